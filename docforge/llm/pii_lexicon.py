"""Word lists and alphabets used to detect names and generate surrogates."""

# Common given names by script and gender. A name is only replaced by another from the same list.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amelia Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena Elizabeth
        Emily Emma Fatima Giulia Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura
        Linda Lucia Margaret Maria Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah
        Sofia Susan
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Christopher Daniel David Edward
        François George Giovanni Hans Henry Jacques James Javier John José Joseph Juan Klaus Luis
        Marco Matthew Michael Miguel Mohammed Nicolas Paul Peter Pierre Richard Robert Stefan Thomas
        William Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female",
    ): """
        Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
    """.split(),
    (
        "Cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей
    """.split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}

# Honorifics that precede a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra".split()

# Surname suffixes that indicate gender or origin. They are preserved; only the stem is replaced.
SURNAME_ENDINGS = (
    "ов ова ев ева ин ина ский ская енко ος ου ης η ας α ov ova ová ski ska".split()
)

# Keywords that precede a credential, as in `password=...`.
SECRET_LABELS = "password passwd secret token api_key api-key apikey".split()

# Characters are replaced within their own alphabet (e.g. vowels), so names stay pronounceable.
DIGITS, HEX_LETTERS = "0123456789", "abcdef"
LETTERS = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгдзклмнпрстфхчш",
    "αεηιουω",
    "βγδζθκλμνπρστφχ",
)
# Fallback alphabets for any other letter in these scripts. Unlisted scripts fall back to Latin.
LETTERS_BY_SCRIPT = {
    "Cyrillic": "бвгдклмнпрст",
    "Greek": "αεηιουω",
    "Arabic": "بتجدرسعفقكلمن",
    "Hebrew": "אבגדהלמנסרשת",
    "Devanagari": "कगचजतदनपबमरलस",
    "Hangul": "가나다라마바사아자하",
    "Hiragana": "あかさたなはまやらわ",
    "Katakana": "アカサタナハマヤラワ",
    "Han": "王李张刘陈杨黄赵周吴",
}
