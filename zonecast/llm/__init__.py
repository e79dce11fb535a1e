"""Operators that turn raw text into training data for language models.

The forecasting library does not depend on this subpackage.

- Scoring and filtering: :mod:`.quality`, :mod:`.toxicity`, :mod:`.licences`, :mod:`.urls`
- Deduplication and similarity search: :mod:`.simhash`, :mod:`.decontamination`, :mod:`.neighbours`
- Mixing and output formatting: :mod:`.mixing`, :mod:`.chat`, :mod:`.token_store`

:mod:`.queries` applies each operator to the tables in a data directory.
"""
