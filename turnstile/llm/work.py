"""Written intermediate results in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnstile.session import work_dir


def saved(frame: DataFrame) -> DataFrame:
    """The rows of ``frame``, computed once and kept in the session's checkpoint folder.

    Later reads survive a lost executor, and the files go with the frame.
    """
    work_dir(frame.sparkSession)
    return frame.checkpoint()
