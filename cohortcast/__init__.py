"""Audience delivery on Spark: from marketplace events to hashed upload batches."""

from cohortcast.session import build_session
from cohortcast.workspace import Workspace

__all__ = ["Workspace", "build_session"]
