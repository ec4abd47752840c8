"""Parse per-manager coaching findings from landed language model responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.codes import HTTP_OK
from dealwright.operators.merge import latest_per_key

# Labels that the model is prompted to use as line prefixes within a finding.
_PATTERN_LABEL = "Паттерн:"
_LINE_LABELS = {
    "won_value": "Выигранные:",
    "lost_value": "Проигранные:",
    "advice": "Рекомендация:",
}

_FINDING_START_PATTERN = rf"(?md)^[ \t\r]*[0-9]+\. *{_PATTERN_LABEL}"


def parse_latest_findings(responses: DataFrame, managers: DataFrame) -> DataFrame:
    """Parse the findings, numbered from 1, in the latest valid response for each stored manager.

    A response is valid if it succeeded, is not truncated and contains at least one finding. Timestamp ties are broken
    by the highest response ID. Each finding spans from its numbered pattern line to the next. Markdown bold markers
    are ignored, the first occurrence of a repeated label is used, and a missing or empty line yields null.
    """

    def build_line_value_sql(prefix_pattern: str) -> str:
        extract_sql = rf"regexp_extract(finding, r'{prefix_pattern}([^\n]*)')"
        return rf"nullif(btrim({extract_sql}, ' \t\r'), '')"

    valid_responses = (
        responses.filter(f"http_status = {HTTP_OK} AND stop_reason = 'end'")
        .selectExpr(
            "manager_id",
            "replace(reply, '*') AS reply",
            "struct(responded_at, response_id) AS response",
        )
        .filter(F.col("reply").rlike(_FINDING_START_PATTERN))
    )
    return (
        latest_per_key(valid_responses, ["manager_id"], "response")
        .join(managers.selectExpr("id AS manager_id"), "manager_id", "left_semi")
        .select(
            "*",
            F.posexplode(F.split("reply", _FINDING_START_PATTERN)).alias(
                "finding_no", "finding"
            ),
        )
        .filter("finding_no > 0")
        .selectExpr(
            "manager_id",
            "finding_no",
            f"{build_line_value_sql('^')} AS pattern",
            *[
                f"{build_line_value_sql(rf'\n[ \t\r]*{label}')} AS {column}"
                for column, label in _LINE_LABELS.items()
            ],
            "response.response_id",
            "response.responded_at",
        )
    )
