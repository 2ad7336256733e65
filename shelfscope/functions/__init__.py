from . import money, text
from .text import normalize_text

__all__ = ["money", "text", "normalize_text"]
