"""The session and data folders of the other tests."""

from tests.conftest import scratch, small_dir, spark

__all__ = ["scratch", "small_dir", "spark"]
