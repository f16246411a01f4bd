"""Incremental secret scanning backed by a content-addressed ledger, using only built-in Spark functions.

Each version of a path is keyed by the SHA-256 of its text, and each rule by a digest of its definition. The ledger
records the scanned (blob, rule version) pairs and their findings. A run scans only the missing pairs and joins the
findings back to every path containing the blob. Identical content is therefore scanned once, and new content or a
changed rule triggers no other rescans. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from airlens.llm.frames import unique_column_name, with_text
from airlens.sources.folders import Folder
from airlens.sources.scratch import (
    create_scratch_folder,
    shuffles_freed,
    write_and_read,
)

_SCANNED_SCHEMA = "blob binary, rule_versions array<string>"
_FINDINGS_SCHEMA = (
    "blob binary, rule_version string, start int, end int, byte_start int, byte_end int"
)
_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class Rule:
    """Detects leftmost, non-overlapping matches of a Java regex whose ``group`` has at least ``min_length`` characters.

    The pattern must not match the empty string. A finding spans the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]++-----END [A-Z ]{11,31}-----",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("url_password", r"://[^\s:/@]{1,128}+:[^\s:/@]{6,128}+@"),
)


def _blob() -> Column:
    return unhex(sha2(coalesce(col("text").cast("string"), lit("")), 256))


def _find_rule_matches(rule: Rule) -> Column:
    """Return each match's length, gap from the previous match, and ``min_length`` check, or null if there are none."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("value"),
    )

    def measure_match(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            index.alias("number"),
            length(part["gap"]).alias("gap"),
            length(part["match"]).alias("length"),
            octet_length(part["gap"]).alias("byte_gap"),
            octet_length(part["match"]).alias("byte_length"),
            (length(part["value"]) >= rule.min_length).alias("counts"),
        )

    is_pending = array_contains("rule_versions", rule.version)
    return when(
        is_pending & col("text").rlike(rule.pattern), transform(parts, measure_match)
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob with its pending ``rule_versions``. Offsets are cumulative sums, which keeps the cost linear."""
    matches = blobs.select(
        "blob", inline(flatten(array_compact(array(*map(_find_rule_matches, rules)))))
    )
    match_window = Window.partitionBy("blob", "rule_version").orderBy("number")
    end = F.sum(col("gap") + col("length")).over(match_window).cast("int")
    byte_end = (
        F.sum(col("byte_gap") + col("byte_length")).over(match_window).cast("int")
    )
    return (
        matches.distinct()
        .withColumns({"end": end, "byte_end": byte_end})
        .withColumns(
            {
                "start": col("end") - col("length"),
                "byte_start": col("byte_end") - col("byte_length"),
            }
        )
        .filter("counts")
        .select("blob", "rule_version", "start", "end", "byte_start", "byte_end")
    )


@dataclass(frozen=True)
class ScanLedger:
    """Scan history and findings persisted in a folder. Each run commits atomically; only one writer at a time."""

    folder: Folder

    def _read(self, name: str, schema: str) -> DataFrame:
        spark = self.folder.spark
        if not self.folder.latest_version():
            return (
                spark.range(0)
                .select(lit(None).cast(f"struct<{schema}>").alias("row"))
                .select("row.*")
            )
        return spark.read.schema(schema).parquet(
            (self.folder / "version=*" / name).path
        )

    def scanned(self) -> DataFrame:
        """Return one row per blob and run, with the rule versions applied in that run."""
        return self._read("scanned", _SCANNED_SCHEMA)

    def findings(self) -> DataFrame:
        return self._read("findings", _FINDINGS_SCHEMA)

    def split_off_clean(self, versions: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split scanned rows into those known to be clean and those that may have findings, without shuffling either.

        Blobs with findings populate a broadcast Bloom filter of at most ``_FILTER_WORDS`` 64-bit words. As the filter
        fills up, more clean rows land in the second DataFrame as false positives.
        """

        def locate_filter_bit(blob: Column) -> tuple[Column, Column]:
            bit_index = pmod(xxhash64(blob), lit(64 * _FILTER_WORDS))
            return shiftright(bit_index, 6), call_function(
                "shiftleft", lit(1).cast("bigint"), bit_index % 64
            )

        word_index, bit_mask = locate_filter_bit(col("blob"))
        word_col = unique_column_name(versions, "_word")
        bits_col = unique_column_name(versions, "_bits")
        bloom_filter = (
            self.findings()
            .groupBy(word_index.alias(word_col))
            .agg(bit_or(bit_mask).alias(bits_col))
        )
        word_index, bit_mask = locate_filter_bit(_blob())
        in_filter = (word_index == col(word_col)) & (
            bit_mask.bitwiseAND(col(bits_col)) != 0
        )
        return tuple(
            versions.join(broadcast(bloom_filter), in_filter, how)
            for how in ("left_anti", "left_semi")
        )

    def update(
        self, versions: DataFrame, rules: Sequence[Rule], path: Sequence[str]
    ) -> None:
        """Scan and record new (blob, rule version) pairs. Each blob is read from just one of the paths containing it."""
        blobs = versions.select(
            _blob().alias("blob"),
            xxhash64(*path).alias("holder"),
            col("text").cast("string"),
        )
        scan_history = (
            self.scanned()
            .groupBy("blob")
            .agg(flatten(collect_list("rule_versions")).alias("seen"))
        )
        pending_rules = array_except(
            lit([rule.version for rule in rules]), coalesce("seen", array())
        )
        pending = (
            blobs.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(scan_history, "blob", "left")
            .select("blob", "holder", pending_rules.alias("rule_versions"))
            .filter(size("rule_versions") > 0)
        )
        with self.folder.new_version() as staging_dir, shuffles_freed(
            self.folder.spark
        ):
            # Materialise so Spark knows the size and can broadcast a small pending set instead of shuffling the text.
            pending = write_and_read(pending, staging_dir / "scanned")
            _scan_blobs(blobs.join(pending, ["blob", "holder"]), rules).write.parquet(
                (staging_dir / "findings").path
            )


def scan_secrets(
    versions: DataFrame,
    ledger: ScanLedger | None = None,
    rules: Sequence[Rule] = RULES,
    path: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update the ledger and add a ``findings`` column, sorted by start offset and then by rule order.

    ``path`` lists the key columns that identify a version, such as repository, file and commit. Each finding has a
    ``kind`` and zero-based, end-exclusive offsets: ``start``/``end`` in code points and ``byte_start``/``byte_end`` in
    UTF-8 bytes. Findings from different rules may overlap. If no ledger is given, one is created in the shared folder.

    Null or empty text has no findings. All rows are returned, including duplicates, and any column may be null.
    """
    return _with_findings(
        versions, _update_ledger(ledger, versions, rules, path), rules
    )


def _update_ledger(
    ledger: ScanLedger | None,
    versions: DataFrame,
    rules: Sequence[Rule],
    path: Sequence[str],
) -> ScanLedger:
    ledger = ledger or ScanLedger(
        create_scratch_folder(versions.sparkSession, "ledger")
    )
    ledger.update(versions, rules, path)
    return ledger


def _with_findings(
    versions: DataFrame, ledger: ScanLedger, rules: Sequence[Rule]
) -> DataFrame:
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    ).cast("int")
    kind = element_at(lit([rule.kind for rule in rules]), rule_position)
    finding = struct(
        "start",
        rule_position.alias("place"),
        "end",
        kind.alias("kind"),
        "byte_start",
        "byte_end",
    )
    sorted_findings = transform(
        sort_array(collect_list(finding)), lambda x: x.dropFields("place")
    )
    blob_col = unique_column_name(versions, "_blob")
    findings_col = unique_column_name(versions, "_found")
    findings_by_blob = (
        ledger.findings()
        .filter(rule_position > 0)
        .groupBy(col("blob").alias(blob_col))
        .agg(sorted_findings.alias(findings_col))
    )
    # Rehash the join key to force a dedicated shuffle, so Spark can split partitions skewed by a hot blob.
    hash_col = unique_column_name(versions, "_route")
    keyed_versions = versions.withColumn(blob_col, _blob()).withColumn(
        hash_col, F.hash(blob_col)
    )
    joined = keyed_versions.join(
        findings_by_blob.withColumn(hash_col, F.hash(blob_col)),
        [hash_col, blob_col],
        "left",
    )
    return joined.withColumn("findings", coalesce(findings_col, array())).drop(
        hash_col, blob_col, findings_col
    )


def _redact_text(text: Column, findings: Column, placeholder: str) -> Column:
    """Replace the findings in ``text`` with the placeholder.

    With starts and ends sorted independently, the n-th end and the next start bound clean text unless findings overlap.
    """
    gap_starts = concat(array(lit(0)), sort_array(findings["byte_end"]))
    gap_ends = concat(sort_array(findings["byte_start"]), array(octet_length(text)))
    gaps = F.filter(
        arrays_zip(gap_starts.alias("start"), gap_ends.alias("end")),
        lambda gap: gap.start <= gap.end,
    )

    def extract_clean_parts(text_bytes: Column) -> Column:
        return transform(
            gaps,
            lambda gap: substring(text_bytes, gap.start + 1, gap.end - gap.start).cast(
                "string"
            ),
        )

    # Wrap the text in a single-element array so it is cast to binary once rather than once per gap.
    parts = transform(array(text.cast("binary")), extract_clean_parts)[0]
    return when(size(findings) > 0, array_join(parts, placeholder)).otherwise(text)


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    ledger: ScanLedger | None = None,
    rules: Sequence[Rule] = RULES,
    path: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Replace secrets detected by ``scan_secrets`` with the placeholder, merging overlapping findings.

    All rows and columns are preserved; only ``text`` and ``n_chars`` change in rows with findings. Null text stays null.
    """
    ledger = _update_ledger(ledger, docs, rules, path)
    clean, candidates = ledger.split_off_clean(docs)
    backup_col = unique_column_name(docs, "_findings")
    redacted_col = unique_column_name(docs, "_secrets")
    findings_col = next(
        (column for column in docs.columns if column.lower() == "findings"), "findings"
    )
    scanned = _with_findings(
        candidates.withColumnRenamed(findings_col, backup_col), ledger, rules
    )
    scanned = scanned.withColumn(
        redacted_col, _redact_text(col("text"), col("findings"), placeholder)
    ).drop("findings")
    return clean.union(with_text(scanned, col(redacted_col)).drop(redacted_col))
