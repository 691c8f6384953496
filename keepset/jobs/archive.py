"""Split a table into retained and archived rows by popularity."""

from pyspark.sql import DataFrame

from keepset.operators.selection import with_kept_flag
from keepset.sources.sinks import write_table


def split_keep_and_archive(
    scored_df: DataFrame, keep_percent: int, output_path: str
) -> DataFrame:
    """Write the most popular rows to ``output_path/kept`` and the rest to ``output_path/archived``.

    ``keep_percent`` is rounded up to whole rows. Returns all rows with ``rank`` and ``kept``.
    """
    ranked_df = with_kept_flag(
        scored_df, (scored_df.count() * keep_percent + 99) // 100
    )
    kept_df = write_table(ranked_df.filter("kept"), f"{output_path}/kept")
    return kept_df.unionByName(
        write_table(ranked_df.filter("NOT kept"), f"{output_path}/archived")
    )
