"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer `doc_id` and a string `text`; the embedding operator
takes `vec_id` and `embedding`. Several scan their input more than once, so it should be a
materialized table. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, including duplicate rows and null or duplicate ids;
- empty input produces an empty result with the usual schema;
- extra columns never affect the result. When they are passed through, a result column overwrites
  any input column with the same name.
"""
