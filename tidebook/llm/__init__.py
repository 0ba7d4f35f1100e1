"""Text corpus preprocessing for language model training.

Document operators take a DataFrame with an integer `doc_id` column and a `text` column, and share these conventions:

- A document is a `(doc_id, text)` pair. Rows with the same pair count as one document, and each gets the same result.
- A null text is treated as empty. A null `doc_id` is preserved and sorts last.
- Texts are processed in full, regardless of length. Empty input produces empty output.
- Other columns are ignored, whatever their names. Functions that filter or rewrite documents pass them through as is.
"""

import sys

from pyspark import cloudpickle

# Parts of this package run on executors. Pickle it by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
