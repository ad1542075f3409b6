"""Text corpus preprocessing for LLM training. Nothing else in the library depends on this subpackage."""

from spendlens.session import register_module_by_value

register_module_by_value(__name__)
