"""Operators that turn raw documents and chats into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless its docstring says otherwise, an operator

- treats null text as empty, and always processes the full text;
- returns each input row once, with all its columns, so duplicate rows get identical results;
- overwrites input columns that share a name with its outputs, and leaves all other columns unchanged;
- returns an empty DataFrame with its usual schema for empty input.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
