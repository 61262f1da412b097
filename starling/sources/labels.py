"""Parse a SAS format-description file into (section, code, label) rows.

The file arrives as rows ``(file_name, line_no, text)``.  Sections open with
a comment header naming a variable (``/* I94PORT - ...``; ``I94CIT & I94RES``
names one shared section ``I94CIT_I94RES``) and hold ``code = 'label'``
lines.  Every header closes the previous section, so pairs of unrequested
sections never leak into requested ones, and pairs written inside a
header's comment (the visa codes) still count.

Headers are rare, so each file's headers are gathered into one small
sorted array and joined to every line; a line finds its section by
searching that array.  Lines are never grouped per file, so one very long
file is still parsed by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

# The variables whose code lists the travel warehouse needs.
REQUESTED_SECTIONS = ("I94CIT_I94RES", "I94PORT", "I94MODE", "I94ADDR", "I94VISA")

# A header: optional blanks, "/*", a variable name (or "A & B"), then " - " or " & ".
HEADER_PATTERN = r"^[ \t]*/\*[ \t]*(\w+(?: & \w+)*)(?: - | & )"

# Characters stripped from both ends of a code and of a label, repeatedly.
_TRIM_PATTERN = r"^[ \t';]+|[ \t';]+$"


def _clean(c):
    return F.replace(F.regexp_replace(c, _TRIM_PATTERN, ""), F.lit("''"), F.lit("'"))


def extract_code_labels(lines: DataFrame,
                        sections: Sequence[str] = REQUESTED_SECTIONS) -> DataFrame:
    """(section, code, label, file_name, line_no) for each pair of the requested sections."""
    lines = lines.dropDuplicates(["file_name", "line_no"])
    name = F.regexp_extract("text", HEADER_PATTERN, 1)
    marked = lines.withColumn("_header", F.when(name != "", F.replace(name, F.lit(" & "), F.lit("_"))))
    headers = (marked.filter(F.col("_header").isNotNull())
               .groupBy("file_name")
               .agg(F.sort_array(F.collect_list(F.struct("line_no", F.col("_header").alias("name"))))
                    .alias("_headers")))
    with_headers = marked.filter(F.col("_header").isNull() & F.col("text").contains("=")) \
        .join(headers, "file_name", "left")
    opened = F.filter("_headers", lambda h: h["line_no"] <= F.col("line_no"))
    section = F.try_element_at(opened, F.lit(-1))["name"]
    pairs = with_headers.select(
        section.alias("section"),
        _clean(F.substring_index("text", "=", 1)).alias("code"),
        _clean(F.expr("substr(text, instr(text, '=') + 1)")).alias("label"),
        "file_name", "line_no")
    return pairs.filter(F.col("section").isin(list(sections)))


def code_table(pairs: DataFrame, section: str, key: str, value: str, integer_key: bool) -> DataFrame:
    """One row per code of ``section``; when a code repeats, the later line wins."""
    rows = pairs.filter(F.col("section") == section)
    code = F.col("code").try_cast("int") if integer_key else F.col("code")
    rows = rows.withColumn(key, code).filter(F.col(key).isNotNull())
    latest = rows.groupBy(key).agg(F.max(F.struct("file_name", "line_no", "label")).alias("_l"))
    return latest.select(key, F.col("_l.label").alias(value))


def labels_as_json_records(pairs: DataFrame) -> DataFrame:
    """One record per section: its ordered list of {key, val} pairs."""
    grouped = pairs.groupBy("section").agg(
        F.sort_array(F.collect_list(F.struct("file_name", "line_no", "code", "label"))).alias("_p"))
    return grouped.select("section", F.transform(
        "_p", lambda p: F.struct(p["code"].alias("key"), p["label"].alias("val"))).alias("pairs"))


EXTRACT_CODE_LABELS_SQL = r"""
WITH l AS (SELECT DISTINCT ON (file_name, line_no) * FROM label_lines),
h AS (SELECT *, replace(nullif(regexp_extract(text, '^[ \t]*/\*[ \t]*(\w+(?: & \w+)*)(?: - | & )', 1), ''),
                        ' & ', '_') AS header FROM l),
s AS (SELECT *, last_value(header IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section FROM h)
SELECT section,
       replace(regexp_replace(substr(text, 1, strpos(text, '=') - 1), '^[ \t'';]+|[ \t'';]+$', '', 'g'), '''''', '''') AS code,
       replace(regexp_replace(substr(text, strpos(text, '=') + 1), '^[ \t'';]+|[ \t'';]+$', '', 'g'), '''''', '''') AS label,
       file_name, line_no
FROM s WHERE header IS NULL AND strpos(text, '=') > 0
  AND section IN ('I94CIT_I94RES', 'I94PORT', 'I94MODE', 'I94ADDR', 'I94VISA')
"""
