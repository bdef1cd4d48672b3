"""Text and embedding preprocessing for language-model training. Nothing else in the library depends on this package."""

from ladderworks.session import register_module_by_value

register_module_by_value(__name__)
