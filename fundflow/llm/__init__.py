"""Operators that prepare text corpora for language-model training.

Nothing else in ``fundflow`` imports this package. The operators read only the columns named in
their arguments and define their own output schemas, so extra input columns never cause collisions.
"""

from fundflow.execution import register_modules_by_value

register_modules_by_value(__name__)
