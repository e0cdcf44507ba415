"""How the cleaning steps find winners, on rows made up for the test."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from replenish.operators.cleaning import RAW_ISSUE_COLUMNS, winning_issue_rows


def test_winners_are_sorted_by_the_hash_of_their_id(spark, capsys):
    rows = [(f"ISS00000000{i % 7}", f"E{i}", "Camisa", "M", "LIM", f"2025-01-{i // 7 + 1:02}", "1") for i in range(70)]
    issues = spark.createDataFrame(rows + rows[-7:] + [("", *rows[0][1:])], RAW_ISSUE_COLUMNS[:-1]).withColumn(
        "loaded_at", F.lit("2025-02-01").cast("timestamp"))
    won = winning_issue_rows(issues)
    assert sorted((r.issue_id, r.employee_id, r.issue_date) for r in won.collect()) == [
        (f"ISS00000000{i}", f"E{63 + i}", "2025-01-10") for i in range(7)]
    won.explain()
    sorts = [line for line in capsys.readouterr().out.splitlines() if "- Sort [" in line]
    assert sorts and all(re.search(r"Sort \[\w+#\d+L .*issue_id#", line) for line in sorts)  # L: a BIGINT comes first
