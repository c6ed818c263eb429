"""Per-message log of a counting job, for troubleshooting after the topic's retention has expired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from sightcount.functions.faces import face_count
from sightcount.functions.keys import CountKey
from sightcount.operators.counting import is_countable
from sightcount.operators.decode import CAPTURE_FIELDS, MALFORMED, NO_IDS, PayloadFields
from sightcount.operators.unnest import find_defective_faces_with_json
from sightcount.sources.tables import POSITION_COLUMNS

# Downstream log consumers depend on these exact line prefixes.
MALFORMED_PREFIX = "json error format! json : "
FACE_COUNT_PREFIX = "face count : "
NO_IDS_PREFIX = "无vids"


def build_message_log(
    decoded_df: DataFrame, key: CountKey, fields: PayloadFields = CAPTURE_FIELDS
) -> DataFrame:
    """Build a log ``line`` for each malformed payload, counted face array and face without IDs.

    Each row has the message's position and a log ``level``. Face-level rows also set ``face_no``.
    """

    def format_lines(df: DataFrame, level: str, prefix: str, text: Column) -> DataFrame:
        face_no = col("face_no") if "face_no" in df.columns else lit(None).cast("int")
        columns = face_no, lit(level), concat(lit(prefix), text)
        return df.select(*POSITION_COLUMNS, *columns).toDF(
            *POSITION_COLUMNS, "face_no", "level", "line"
        )

    malformed_df = decoded_df.filter(col("status") == MALFORMED)
    countable_df = decoded_df.filter(is_countable(key) & col("faces").isNotNull())
    missing_ids_df = find_defective_faces_with_json(countable_df, fields).filter(
        col("defect") == NO_IDS
    )
    return (
        format_lines(malformed_df, "ERROR", MALFORMED_PREFIX, col("payload"))
        .union(
            format_lines(
                countable_df, "INFO", FACE_COUNT_PREFIX, face_count().cast("string")
            )
        )
        .union(format_lines(missing_ids_df, "INFO", NO_IDS_PREFIX, col("face")))
    )
