"""Text corpus preparation for language-model training: filtering, deduplication, scoring, encoding.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Unless documented
otherwise, an operator

- returns every input row, including duplicates, so empty input produces empty output;
- preserves all input columns, whatever their names, except those overwritten by its output columns;
- processes texts of any length without truncation, and treats null text as an empty string;
- accepts null or duplicate `doc_id` values.

Nothing else in the library depends on this package.
"""
