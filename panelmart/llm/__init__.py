"""Operators that prepare text corpora for training language models. Nothing else in the library imports them."""

from panelmart.session import pickle_module_by_value

pickle_module_by_value(__name__)
