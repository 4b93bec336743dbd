"""Customer retention and lifetime-value analytics on Apache Spark."""

from patronage.errors import CheckFailed, SchemaError
from patronage.session import build_session
from patronage.settings import Settings, load_settings

__all__ = ["CheckFailed", "SchemaError", "Settings", "build_session", "load_settings"]
__version__ = "0.2.0"
