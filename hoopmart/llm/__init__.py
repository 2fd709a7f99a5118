"""Operators that prepare a text corpus for training a language model.

Each operator takes DataFrames and reads only the columns listed in its docstring, so other columns
never collide with the ones it adds. ``queries`` applies each operator to a directory of tables. Nothing else
in the library depends on this package.
"""

from hoopmart.runtime import register_module_by_value

register_module_by_value(__name__)
