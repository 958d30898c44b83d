"""Prepare a text corpus for language model training.

The operators take a DataFrame with an integer `doc_id` and a `text` column, or pages with `url` and
`html`. Extra columns pass through, and an output column overwrites an input column of the same
name. `jobs` applies each operator to stored tables. The rest of docforge does not use this package.
"""
