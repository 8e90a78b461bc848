"""Recover the intended fields of malformed records.

Each malformed record is expanded into candidate parses: splitting on each delimiter it contains,
fixing its quoting, and locating values by pattern instead of position. The candidate that best
matches a label record is selected, with ties broken by fewest repairs. Values are only extracted
from the record, never imputed, and valid records are left unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.columns import LABEL_COLUMNS
from labelmill.functions import text
from labelmill.functions.csv_text import (
    field_at,
    is_well_quoted,
    position_of,
    split_fields,
)
from labelmill.functions.keys import empty_to_null, not_blank
from labelmill.operators import records
from labelmill.operators.evaluation import with_pushdown_barrier
from labelmill.operators.joins import skew_join
from labelmill.sources.parquet import write_parquet
from labelmill.sources.scratch import materialize, output_folder
from labelmill.sources.tables import load_table

OTHER_DELIMITERS = ";\t|"

_KEY_PATTERN = f"(?i){text.IMAGE_ID_FORMAT}"
# Any delimiter, except the decimal comma of a value such as 0,87 that follows another delimiter.
_MIXED_DELIMITERS = r"[;\t|]|(?<![;\t|][01]),|,(?![0-9])"
# A quoted field with spaces before its opening quote.
_PADDED_QUOTES = r'(\A|,) ++("[^"]*+") *+(?=,|\z)'
# A properly quoted field (captured so that the replacement preserves it), or any other quote.
_STRAY_QUOTE = r'((?:\A|,)"(?:[^"]++|"")*+"(?=,|\z))| *+" *+'


def repair_malformed_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "csv_records",
) -> DataFrame:
    """Load the valid records together with those that can be repaired.

    ``repair`` lists the repairs applied and is empty for valid records. Output is written to
    ``repaired_labels/outcome=loaded``; records without a usable key go to ``outcome=set_aside``.
    Both partitions keep the ``raw_text`` of malformed records. ``table`` may name another records
    table for the same files, such as ``edited_records``.
    """
    repaired = repair_records(
        *(
            load_table(spark, data_dir, name)
            for name in ("csv_files", table, "label_codes")
        )
    )
    path = f"{output_folder(spark, output_dir)}/repaired_labels"
    written = write_parquet(repaired, path, partition_by=["outcome"])
    return written.filter(F.col("outcome") == "loaded").drop("raw_text", "outcome")


def repair_records(
    files: DataFrame, raw: DataFrame, label_codes: DataFrame
) -> DataFrame:
    """Return one row per record: the label columns, ``repair``, ``raw_text`` and ``outcome``."""
    validated = _flag_valid_records(raw, _recover_headers(files))
    valid = validated.filter("sound").select(
        "record_id",
        "file_id",
        *_extract_by_position(),
        F.lit("").alias("repair"),
        F.lit("loaded").alias("outcome"),
    )
    repaired = _select_best_candidate(
        _generate_repair_candidates(materialize(validated.filter("NOT sound"))),
        label_codes,
    )
    return valid.unionByName(repaired, allowMissingColumns=True)


def _normalize_delimiters(column: str) -> Column:
    return F.translate(column, OTHER_DELIMITERS, "," * len(OTHER_DELIMITERS))


def _recover_headers(files: DataFrame) -> DataFrame:
    """Locate the label columns, normalizing the names and delimiters of rejected headers."""
    exact = records.locate_columns(files)
    rejected = records.headers_without_key(exact).withColumn(
        "header_text", _normalize_delimiters("header_text")
    )
    normalized = records.locate_columns(rejected, loosely=True)
    return (
        records.headers_with_key(exact)
        .withColumn("accepted", F.lit(True))
        .unionByName(normalized.withColumn("accepted", F.lit(False)))
        .select("file_id", "names", "positions", "key_position", "accepted")
    )


def _flag_valid_records(raw: DataFrame, headers: DataFrame) -> DataFrame:
    """Add a ``sound`` flag for records that load as is and have no misaligned key or label."""
    key, label, _ = _extract_by_position()

    def is_aligned(value: Column, pattern: str) -> Column:
        in_any_field = F.col("raw_text").rlike(
            rf'(?U)(?:\A|,)[\s"]*+(?:{pattern})[\s"]*+(?:,|\z)'
        )
        return _matches_pattern(value, pattern) | ~in_any_field

    is_valid = (
        F.col("accepted")
        & records.rejection_reason().isNull()
        & is_well_quoted(F.col("raw_text"))
        & is_aligned(key, _KEY_PATTERN)
        & is_aligned(label, text.LABEL_CODE_FORMAT)
    )
    # Fall back to the default column order when there is no header.
    default_order = F.sequence(F.lit(1), F.lit(len(LABEL_COLUMNS)))
    positions = F.when(F.size("names") > 0, F.col("positions")).otherwise(default_order)
    joined = records.join_headers(raw, headers, "left").withColumn(
        "positions", positions
    )
    return with_pushdown_barrier(joined, "sound", is_valid.eqNullSafe(True))


def _matches_pattern(value: Column, pattern: str) -> Column:
    return text.matches(value, rf"(?U)\s*+(?:{pattern})\s*+").eqNullSafe(True)


def _find_field_position(pattern: str) -> Column:
    """Return the position of the first field that matches ``pattern``."""
    return position_of(
        F.transform("fields", lambda field: _matches_pattern(field, pattern)), True
    )


def _value_at(position: Column) -> Column:
    return empty_to_null(field_at(F.col("fields"), position))


def _extract_by_position() -> list[Column]:
    positions = F.col("positions")
    return [
        _value_at(positions[index]).alias(name)
        for index, name in enumerate(LABEL_COLUMNS)
    ]


def _extract_by_pattern() -> list[Column]:
    """Extract key and label by pattern, and the confidence by its expected offset from the label.

    A bare 0 or 1 could also be a vote or a flag, so other fields are searched for the confidence
    only if the record is known to be misaligned and has no extra columns.
    """
    expected_key_pos, expected_label_pos, expected_confidence_pos = (
        F.col("positions")[index] for index in range(3)
    )
    key_pos = F.col("key_at")
    label_pos = F.col("label_at")
    is_misaligned = ~key_pos.eqNullSafe(expected_key_pos) | ~label_pos.eqNullSafe(
        expected_label_pos
    )
    shifted_pos = label_pos + expected_confidence_pos - expected_label_pos
    confidence_pos = F.when(
        _matches_pattern(_value_at(shifted_pos), text.CONFIDENCE_FORMAT), shifted_pos
    ).when(
        is_misaligned & (F.size("fields") <= len(LABEL_COLUMNS)),
        _find_field_position(text.CONFIDENCE_FORMAT),
    )
    positions = key_pos, label_pos, F.nullif(confidence_pos, key_pos)
    return [
        _value_at(position).alias(name)
        for position, name in zip(positions, LABEL_COLUMNS)
    ]


def _explode_repair_options(
    name: str, *options: tuple[str | None, Column | bool, Column]
) -> Column:
    """Explode (repair, condition, value) options into one struct per applicable option."""
    structs = [
        F.when(
            F.lit(condition),
            F.struct(
                F.lit(repair).cast("string").alias("repair"), value.alias("value")
            ),
        )
        for repair, condition, value in options
    ]
    return F.explode(F.array_compact(F.array(*structs))).alias(name)


def _generate_repair_candidates(malformed: DataFrame) -> DataFrame:
    """Generate candidate parses per record: up to 5 quoting x 5 splitting x 2 alignment options."""
    raw = F.col("raw_text")
    quoted = F.col("quoting.value")
    is_quoted_record = raw.startswith('"') & raw.endswith('"') & (F.size("fields") == 1)
    quoting = _explode_repair_options(
        "quoting",
        (None, True, raw),
        (
            "quote_escapes",
            raw.contains('\\"'),
            F.replace(raw, F.lit('\\"'), F.lit('""')),
        ),
        (
            "quote_padding",
            raw.rlike(_PADDED_QUOTES),
            F.regexp_replace(raw, _PADDED_QUOTES, "$1$2"),
        ),
        ("quoted_record", is_quoted_record, F.get("fields", 0)),
        (
            "stray_quotes",
            ~is_well_quoted(raw),
            F.regexp_replace(raw, _STRAY_QUOTE, "$1"),
        ),
    )
    has_other_delimiter = quoted.rlike(f"[{OTHER_DELIMITERS}]")
    splitting = _explode_repair_options(
        "splitting",
        (None, True, split_fields(quoted)),
        *[
            ("delimiter", quoted.contains(d), split_fields(quoted, d))
            for d in OTHER_DELIMITERS
        ],
        (
            "mixed_delimiters",
            has_other_delimiter & quoted.contains(","),
            F.split(quoted, _MIXED_DELIMITERS),
        ),
    )
    alignment = _explode_repair_options(
        "alignment",
        (None, True, F.struct(*_extract_by_position())),
        ("shifted_columns", F.isnotnull("key_at"), F.struct(*_extract_by_pattern())),
    )
    return (
        malformed.select("*", quoting)
        .select("*", splitting)
        .withColumn("fields", F.col("splitting.value"))
        .withColumns(
            {
                "key_at": _find_field_position(_KEY_PATTERN),
                "label_at": _find_field_position(text.LABEL_CODE_FORMAT),
            }
        )
        .select("*", alignment)
        .select("*", "alignment.value.*")
    )


def _select_best_candidate(candidates: DataFrame, label_codes: DataFrame) -> DataFrame:
    key, label, confidence = map(F.col, LABEL_COLUMNS)
    fields, names = F.col("fields"), F.col("names")
    fits_header = ((F.size(fields) == F.size(names)) & (fields != names)).eqNullSafe(
        True
    )
    has_usable_key = _matches_pattern(key, _KEY_PATTERN) | (
        fits_header & not_blank(key)
    )
    scoring_rules = (
        (16, _matches_pattern(key, _KEY_PATTERN)),
        (4, F.col("known_code")),
        (4, _matches_pattern(confidence, text.CONFIDENCE_FORMAT)),
        (2, _matches_pattern(label, text.LABEL_CODE_FORMAT)),
        (1, is_well_quoted(_normalize_delimiters("quoting.value"))),
        # Multiple labels in one record mean that the candidate split a field incorrectly.
        (-8, F.size(F.filter(fields, lambda field: field.contains("/m/"))) > 1),
    )
    score = sum(
        F.when(condition, weight).otherwise(0) for weight, condition in scoring_rules
    )

    changes = F.array_compact(
        F.array("quoting.repair", "splitting.repair", "alignment.repair")
    )
    repair = F.concat_ws(
        ",",
        F.when(~F.col("accepted").eqNullSafe(True), "header"),
        changes,
        F.when(F.size(fields) < F.size(names), "padded"),
        F.when(
            (F.size(fields) > F.size(names)) & (F.size(names) > 0), "surplus_fields"
        ),
    )
    candidate = F.when(has_usable_key, F.struct(*LABEL_COLUMNS, repair.alias("repair")))
    # The lowest sort key is selected. The candidate itself is a deterministic tiebreaker.
    sort_key = F.struct(
        ~has_usable_key, -score, F.size(changes), changes, candidate.alias("won")
    )

    known_codes = label_codes.select("label_name", F.lit(True).alias("known_code"))
    return (
        skew_join(candidates, known_codes, "label_name", "left")
        .groupBy("record_id", "file_id", "raw_text")
        .agg(F.min(sort_key)["won"].alias("won"))
        .withColumn("outcome", F.when(F.isnull("won"), "set_aside").otherwise("loaded"))
        .select("record_id", "file_id", "won.*", "outcome", "raw_text")
    )
