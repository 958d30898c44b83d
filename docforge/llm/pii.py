"""Replacing personal data by keyed surrogates of the same kind, with built-in functions only.

Across the whole corpus, one value always gets the same surrogate, however it is written, and two
values never share one. The distinct values propose surrogates in rounds; a proposal that equals a
real value or another's surrogate is drawn again. If a format is too crowded, it is stretched.
"""

import hmac
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docforge.functions.columns import let
from docforge.llm import pii_lexicon as lexicon
from docforge.llm.corpus import join_doc_attributes, doc_key
from docforge.llm.pii_kinds import (
    FORMATTED_KINDS,
    SURNAME,
    WORD_END,
    WORD_START,
    PiiKind,
)
from docforge.operators.joins import salted_join
from docforge.operators.sets import union_all
from docforge.storage import stage

GIVEN_NAME = "given_name"
# After so many draws in vain, each further one stretches the format by one step.
MAX_FORMAT_PRESERVING_ATTEMPTS = 4

_GENERATED_KINDS = {**FORMATTED_KINDS, "surname": SURNAME}
_FORMATTED_PATTERN = "|".join(kind.pattern for kind in FORMATTED_KINDS.values())
_GIVEN_NAME_PATTERN = "|".join(
    name for names in lexicon.GIVEN_NAMES.values() for name in names
)
_TITLE_PATTERN = "|".join(lexicon.TITLES)
_NAME_PART_PATTERN = rf"{SURNAME.pattern}(?:-{SURNAME.pattern})?{WORD_END}"
_NAME_PREFIX_PATTERN = (
    rf"(?:(?:{_TITLE_PATTERN})\.? ){{1,3}}|(?:{_GIVEN_NAME_PATTERN}) "
)
_PERSON_PATTERN = rf"(?=\p{{Lu}}){WORD_START}(?:{_NAME_PREFIX_PATTERN}){_NAME_PART_PATTERN}(?: {_NAME_PART_PATTERN})?"


def _dispatch_by_kind(use: Callable[[PiiKind], Column]) -> Column:
    """What `use` makes of the row's `kind`; null for a given name."""
    cases = (
        F.when(F.col("kind") == name, use(kind))
        for name, kind in _GENERATED_KINDS.items()
    )
    return F.coalesce(*cases)


def _build_mention_pattern(names: Column) -> Column:
    """A text's mentions: the formatted kinds, and every use of the `names` introduced in it."""
    uses = F.concat(F.lit("|(?:"), F.array_join(names, "|"), F.lit(f"){WORD_END}"))
    also = F.when(F.size(names) > 0, uses).otherwise("")
    return F.concat(F.lit(f"{WORD_START}(?:{_FORMATTED_PATTERN}"), also, F.lit(")"))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """One row per match: `doc`, `place` among its matches, `mention`, `kind` and `value`."""
    persons = F.array_join(F.regexp_extract_all("text", F.lit(_PERSON_PATTERN), 0), " ")
    words = F.regexp_extract_all(persons, F.lit(SURNAME.pattern), 0)
    names = F.array_except(words, F.lit(lexicon.TITLES))
    matches = F.regexp_extract_all("text", let(names, _build_mention_pattern), 0)
    mention = F.col("mention")
    patterns = {name: kind.pattern for name, kind in FORMATTED_KINDS.items()} | {
        GIVEN_NAME: _GIVEN_NAME_PATTERN
    }
    kinds = (
        F.when(mention.rlike(f"^(?:{pattern})$"), name)
        for name, pattern in patterns.items()
    )
    given_name = F.when(F.col("kind") == GIVEN_NAME, mention)
    return (
        docs.select(doc_key(), F.posexplode(matches).alias("place", "mention"))
        .withColumn("kind", F.coalesce(*kinds, F.lit("surname")))
        .withColumn(
            "value",
            F.coalesce(given_name, _dispatch_by_kind(lambda kind: kind.value(mention))),
        )
    )


def _derive_secret_key(entities: DataFrame) -> str:
    """A key that only someone who holds all the real values can know."""
    parts = (
        F.bit_xor(F.xxhash64(F.sha2("value", 256), F.lit(part))) for part in range(4)
    )
    return ",".join(map(str, entities.agg(*parts).first()))


def _substitute_given_name(name: Column, key: str) -> Column:
    """The next of the same script and gender in a keyed order, which cannot collide."""
    pairs = []
    for names in lexicon.GIVEN_NAMES.values():
        ring = sorted(
            names, key=lambda one: hmac.digest(key.encode(), one.encode(), "sha256")
        )
        pairs += [
            f"{ring[place - 1]}:{following}" for place, following in enumerate(ring)
        ]
    return F.str_to_map(F.lit(",".join(pairs)))[name]


def _generate_candidates(
    pending: DataFrame, taken: DataFrame, key: str, attempt: int
) -> DataFrame:
    """Draw a `surrogate` for each `kind` and `value`, and say if it `is_free` to keep it."""
    seed = F.sha2(F.concat_ws("\0", F.lit(key), "kind", F.lit(attempt), "value"), 256)
    stretch = F.lit(max(attempt - MAX_FORMAT_PRESERVING_ATTEMPTS + 1, 0))
    drawn = _dispatch_by_kind(
        lambda kind: kind.draw(F.col("value"), F.col("seed"), stretch)
    )
    is_first = (
        F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("value"))
        == 1
    )
    holders = taken.withColumnRenamed("value", "holder").hint("merge")
    return (
        pending.withColumn("seed", seed)
        .select("kind", "value", drawn.alias("surrogate"))
        .join(holders, ["kind", "surrogate"], "left")
        .select(
            "kind",
            "value",
            "surrogate",
            (F.isnull("holder") & is_first).alias("is_free"),
        )
    )


def _assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add to each distinct `kind` and `value` a `surrogate` of its own."""
    is_given = F.col("kind") == GIVEN_NAME
    value = F.col("value")
    settled = [
        entities.where(is_given).withColumn(
            "surrogate", _substitute_given_name(value, key)
        )
    ]
    real = entities.withColumn("surrogate", value)
    pending = entities.where(~is_given)
    while not pending.isEmpty():
        proposals = stage(
            _generate_candidates(
                pending, union_all([real, *settled]), key, len(settled) - 1
            )
        )
        settled.append(proposals.where("is_free").drop("is_free"))
        pending = proposals.where("NOT is_free").select("kind", "value")
    return union_all(settled)


def _collect_replacements(mentions: DataFrame, surrogates: DataFrame) -> DataFrame:
    """Per `doc`, what to write for each of its matches, and the `names` among those."""
    entity = F.concat("kind", F.lit(" "), "value").alias("entity")
    by_entity = surrogates.select(entity, "surrogate")
    mention = F.col("mention")
    surrogate = F.col("surrogate")
    written = F.coalesce(
        _dispatch_by_kind(lambda kind: kind.write(mention, surrogate)), surrogate
    )
    edit = F.struct(
        "place",
        F.when(surrogate.isNotNull(), F.col("kind")).alias("kind"),
        F.when(surrogate.isNotNull(), written).otherwise(mention).alias("text"),
    )
    name = F.when(~F.col("kind").isin(*FORMATTED_KINDS), mention)
    return (
        salted_join(mentions.select("*", entity), by_entity, "entity")
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_set(edit)).alias("edits"),
            F.collect_set(name).alias("names"),
        )
    )


def _apply_replacements(facts: Column) -> dict[str, Column]:
    gaps = F.split("text", _build_mention_pattern(facts["names"]))
    woven = F.zip_with(
        gaps, facts["edits"], lambda gap, edit: F.concat_ws("", gap, edit["text"])
    )
    replaced = F.filter(facts["edits"], lambda edit: edit["kind"].isNotNull())
    return {
        "text": F.when(facts.isNull(), F.col("text")).otherwise(
            F.array_join(woven, "")
        ),
        "replaced_kinds": F.coalesce(replaced["kind"], F.array()),
    }


def replace_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Put surrogates into each `text`, and add `replaced_kinds`, the kind of each in order.

    Found are e-mail addresses, card numbers with a right check digit, US social security numbers,
    IPv4 addresses, phone numbers, labelled secrets, and names that follow a title or begin with a
    listed given name. Such a name is also replaced wherever else the text uses a part of it.
    Surrogates keep the format, letter case and script; names also keep their gender.

    No surrogate equals a real value of the corpus, except that listed given names swap among
    themselves. The same secret `key` gives the same surrogates, unless other data makes them
    collide. Without one, it is derived from all the values found, so only the same corpus gives
    the same surrogates again. The key and the real values pass through plans and scratch tables.

    Null and empty texts, and those without such data, stay as they are; long ones are taken whole.
    Ids may be null or repeated, and repeated rows stay. An empty table gives no rows.
    """
    mentions = stage(_extract_mentions(docs))
    entities = stage(mentions.select("kind", "value").dropna().distinct())
    surrogates = _assign_surrogates(entities, key or _derive_secret_key(entities))
    return join_doc_attributes(
        docs, _collect_replacements(mentions, surrogates), _apply_replacements
    )
