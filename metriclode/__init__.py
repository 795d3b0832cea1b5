"""Turn dashboard and warehouse audit logs into a governed catalogue of business metrics."""

from metriclode.session import build_session
from metriclode.settings import Settings

__all__ = ["Settings", "build_session"]
