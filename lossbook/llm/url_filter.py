"""Allow or block URLs using host and path-prefix rules stored in a sorted digest array.

Spark hashes, sorts and writes the rules as uncompressed Arrow files, then copies them once to each executor,
where all Python workers share them through memory mapping. A lookup is a vectorised binary search on 64-bit
xxhash digests. Each hit is verified against the stored key, so hash collisions cannot cause false matches.

Matching takes two lookups. The first fetches the rule path lengths for the URL's host and each parent domain.
The second checks the URL's path prefix at each of those lengths. The cost per URL is therefore nearly
independent of the number of rules, and the pages are never shuffled.
"""

import math
import string
import uuid
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    greatest,
    left,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    shiftright,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from lossbook import InputRejected
from lossbook.llm.arrays import change_mask, ranges
from lossbook.llm.corpus import read_corpus
from lossbook.session import ship_library
from lossbook.storage import application_folder, arrow_path, scratch_path

VERDICTS = ("allow", "block")
# (host, path, verdict) rules used when the caller provides none.
DEFAULT_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
SHARD_BYTES = 64 << 20

_URL_PARTS = "://([^/?#]*)([^?#]*)"
# Per-entry overhead in the digest array, excluding the key.
_ENTRY_BYTES = 32
# Must match the seed of Spark's xxhash64.
_SEED = 42
_RULE_MATCH_TYPE = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


def judge_page_urls(
    spark: SparkSession, source: str, *, rules: DataFrame | None = None
) -> DataFrame:
    """Return the allow/block verdict for each page's URL. URLs that match no rule are allowed."""
    pages = read_corpus(spark, source, "pages")
    if rules is None:
        rules = spark.createDataFrame(
            DEFAULT_RULES, "host string, path string, verdict string"
        )
    return filter_urls(pages.select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def url_host(url_col: str) -> Column:
    """Extract the host: the text after the first `://`, up to `/`, `?`, `#` or the end of the URL.

    Only ASCII letters are lowercased. Returns an empty string if the URL has no `://`.
    """
    host = regexp_extract(url_col, _URL_PARTS, 1)
    return coalesce(
        translate(host, string.ascii_uppercase, string.ascii_lowercase), lit("")
    )


def url_path(url_col: str) -> Column:
    """Extract the path, excluding the query and fragment. Returns an empty string if the URL has no `://`."""
    return coalesce(regexp_extract(url_col, _URL_PARTS, 2), lit(""))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    max_bytes: int = 2 << 30,
) -> DataFrame:
    """Add each page's `host` and `path`, the `rule` that decides it (as in `example.org/es/`) and the `verdict`.

    `rules` has `host`, `path` and a `verdict` of allow or block. A rule fits its host and all subdomains if the
    URL's path starts with the rule's. The longest rule wins, and of equally long ones that with the longer
    host. Where none fits, `rule` is null and the verdict is `default`.

    Rows are judged one by one, however often they come. A null URL, or one without `://`, has an empty host
    and path and fits nothing. A rule's null path is empty, a rule without a host or verdict is ignored, and one
    listed with both verdicts blocks. Rules that take more than `max_bytes` are not copied to the executors but
    joined with the different URLs. A very long URL is judged whole, an empty table gives no rows, and other columns
    pass through whatever their names.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    spark = pages.sparkSession
    entries_path = scratch_path(spark, "url-rules")
    _build_rule_entries(rules).write.parquet(entries_path)
    entries = spark.read.parquet(entries_path)
    size_bytes, max_host_length, invalid_count = entries.agg(
        zeroifnull(F.sum(octet_length("key") + _ENTRY_BYTES)),
        zeroifnull(F.max(when(col("path_lengths").isNotNull(), F.length("key")))),
        count_if("faulty"),
    ).first()
    if invalid_count:
        raise InputRejected(
            f"{invalid_count} URL rules have an unknown verdict, a '/' in the host or none before the path"
        )

    # Nest the input columns in a struct to avoid name collisions with intermediate columns.
    parsed = pages.select(
        struct("*").alias("row"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    if size_bytes <= max_bytes:
        index = DigestArray.build(entries.drop("faulty"), size_bytes)

        @arrow_udf(from_arrow_type(_RULE_MATCH_TYPE))
        def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            return match_rules(
                index, hosts.cast(pa.string()), paths.cast(pa.string()), max_host_length
            )

        matched = parsed.withColumn(
            "fit", match_urls(make_valid_utf8("host"), make_valid_utf8("path"))
        )
    else:
        # The rebalance separates the aggregation from the join, so Spark can split partitions skewed by a hot URL.
        matched = parsed.join(
            _match_rules_by_join(parsed, entries, max_host_length).hint("rebalance"),
            ["host", "path"],
            "left",
        )
    output_row = (
        col("row")
        .withField("host", col("host"))
        .withField("path", col("path"))
        .withField("rule", col("fit.rule"))
        .withField("verdict", coalesce("fit.verdict", lit(default)))
    )
    return matched.select(output_row.alias("row")).select("row.*")


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    """Build one lookup entry per `key`, holding a rule's `verdict` or the `path_lengths` of a host's rules.

    A rule with an empty path shares its key with its host, so that entry holds both.
    """
    host = col("host")
    path = col("path")
    verdict = col("verdict")
    normalised = rules.select(
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        coalesce(path, lit("")).alias("path"),
        verdict,
    ).where((host != "") & verdict.isNotNull())
    is_invalid = (
        ~verdict.isin(*VERDICTS)
        | host.contains("/")
        | ((path != "") & ~path.startswith("/"))
    )
    rule_entries = normalised.select(
        concat(host, path).alias("key"), verdict, is_invalid.alias("faulty")
    )
    host_entries = normalised.select(host.alias("key"), F.length(path).alias("length"))
    return (
        rule_entries.unionByName(host_entries, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.max(verdict).alias("verdict"),
            when(count("length") > 0, collect_set("length")).alias("path_lengths"),
            F.max("faulty").alias("faulty"),
        )
    )


@dataclass(frozen=True)
class DigestArray:
    """A sharded lookup index stored as Arrow files sorted by key digest.

    `files` holds (shard number, file name) pairs. Shard n contains the entries where `digest % shards == n`.
    """

    files: tuple[tuple[int, str], ...]
    shards: int
    digest_bits: int

    @classmethod
    def build(
        cls, entries: DataFrame, size: int, digest_bits: int = 64
    ) -> "DigestArray":
        """Index `entries` by their unique string `key` and distribute the shard files to the executors.

        `size` is the estimated total size of the entries in bytes.
        """
        spark = entries.sparkSession
        ship_library(spark)
        num_shards = max(1, math.ceil(size / SHARD_BYTES))
        # Executors added later also fetch these files, so they must persist for the application's lifetime.
        app_dir = application_folder(spark)
        fs, root = arrow_path(app_dir)

        def write_shard(shard: pa.Table) -> pa.Table:
            filename = f"digests-{uuid.uuid4().hex}.arrow"
            table = shard.drop_columns("shard").sort_by("digest").combine_chunks()
            with fs.open_output_stream(f"{root}/{filename}") as sink, pa.ipc.new_file(
                sink, table.schema
            ) as writer:
                writer.write_table(table)
            return pa.table({"shard": shard["shard"][:1], "file": [filename]})

        manifest = (
            entries.withColumn("digest", shiftright(xxhash64("key"), 64 - digest_bits))
            .withColumn("shard", pmod("digest", lit(num_shards)))
            .groupBy("shard")
            .applyInArrow(write_shard, "shard long, file string")
        )
        files = tuple(map(tuple, manifest.collect()))
        for _, filename in files:
            spark.sparkContext.addFile(f"{app_dir}/{filename}")
        return cls(files, num_shards, digest_bits)

    def look_up(self, keys: pa.Array, column: str) -> tuple[np.ndarray, pa.Array]:
        """Return the positions of the `keys` found and their values in `column`. The index must not be empty."""
        encoded = keys.dictionary_encode()
        hashes = map(
            partial(xxhash.xxh64_intdigest, seed=_SEED),
            encoded.dictionary.cast(pa.binary()).to_numpy(False),
        )
        digests = np.fromiter(hashes, np.uint64).view(np.int64)[
            encoded.indices.to_numpy()
        ] >> (64 - self.digest_bits)
        positions, values = [], []
        for shard, filename in self.files:
            batch = _memory_map_batch(SparkFiles.get(filename))
            shard_digests = batch["digest"].to_numpy()
            key_idx = np.flatnonzero(digests % self.shards == shard)
            starts = np.searchsorted(shard_digests, digests[key_idx])
            counts = (
                np.searchsorted(shard_digests, digests[key_idx], side="right") - starts
            )
            key_idx = np.repeat(key_idx, counts)
            candidates = batch.select(["key", column]).take(ranges(starts, counts))
            is_match = pc.equal(candidates["key"], keys.take(key_idx))
            positions.append(key_idx[is_match.to_numpy(zero_copy_only=False)])
            values.append(candidates[column].filter(is_match))
        return np.concatenate(positions), pa.concat_arrays(values)


@lru_cache(maxsize=256)
def _memory_map_batch(path: str) -> pa.RecordBatch:
    return pa.ipc.open_file(pa.memory_map(path)).get_batch(0)


def match_rules(
    index: DigestArray, hosts: pa.Array, paths: pa.Array, max_host_length: int
) -> pa.Array:
    """Return the best matching (rule, verdict) for each host and path, or null if no rule matches."""
    if not index.files:
        return pa.nulls(len(hosts), _RULE_MATCH_TYPE)
    url_idx, domains = _candidate_domains(hosts, max_host_length)
    domain_hits, path_lengths = index.look_up(domains, "path_lengths")
    domain_idx = domain_hits[pc.list_parent_indices(path_lengths).to_numpy()]
    lengths = path_lengths.flatten().to_numpy()
    eligible_idx = np.flatnonzero(
        lengths <= pc.utf8_length(paths).to_numpy()[url_idx[domain_idx]]
    )
    by_length = eligible_idx[np.argsort(lengths[eligible_idx])]
    url_idx = url_idx[domain_idx[by_length]]
    domains = domains.take(domain_idx[by_length])
    lengths = lengths[by_length]

    group_starts = np.flatnonzero(change_mask(lengths))
    length_groups = zip(
        np.split(url_idx, group_starts[1:]), lengths[group_starts].tolist()
    )
    prefixes = [
        pc.utf8_slice_codeunits(paths.take(indices), 0, length)
        for indices, length in length_groups
    ]
    rule_keys = pc.binary_join_element_wise(
        domains, pa.concat_arrays([paths[:0], *prefixes]), ""
    )
    hits, verdicts = index.look_up(rule_keys, "verdict")

    host_lengths = pc.utf8_length(domains).to_numpy()[hits]
    by_precedence = np.lexsort(
        (-host_lengths, -host_lengths - lengths[hits], url_idx[hits])
    )
    best_matches = by_precedence[change_mask(url_idx[hits][by_precedence])]
    best_match_by_url = np.full(len(hosts), -1)
    best_match_by_url[url_idx[hits][best_matches]] = best_matches
    matches = pa.StructArray.from_arrays(
        [rule_keys.take(hits), verdicts.cast(pa.string())],
        fields=list(_RULE_MATCH_TYPE),
    )
    return matches.take(pa.array(best_match_by_url, mask=best_match_by_url < 0))


def _candidate_domains(hosts: pa.Array, max_length: int) -> tuple[np.ndarray, pa.Array]:
    """Return (positions in `hosts`, domains) for every host and parent domain of at most `max_length` characters."""
    suffixes = pc.utf8_slice_codeunits(
        pc.binary_join_element_wise(".", hosts, ""), -max_length - 1
    )
    host_idx = np.arange(len(hosts))
    positions = [host_idx[:0]]
    domains = [suffixes[:0]]
    while (
        has_dot := pc.match_substring(suffixes, ".").to_numpy(zero_copy_only=False)
    ).any():
        host_idx = host_idx[has_dot]
        suffixes = pc.list_element(
            pc.split_pattern(suffixes.filter(has_dot), ".", max_splits=1), 1
        )
        positions.append(host_idx)
        domains.append(suffixes)
    return np.concatenate(positions), pa.concat_arrays(domains)


def _match_rules_by_join(
    urls: DataFrame, entries: DataFrame, max_host_length: int
) -> DataFrame:
    """Return the best match as `fit` for each distinct host and path, omitting those that match no rule.

    Performs the same two lookups as `match_rules`, using joins.
    """
    host, length = col("host"), col("length")
    offsets = sequence(
        greatest(F.length(host) - max_host_length, lit(0)), F.length(host)
    )
    label_starts = F.filter(
        offsets, lambda offset: (offset == 0) | (substring(host, offset, 1) == ".")
    )
    domains = transform(label_starts, lambda offset: substr(host, offset + 1))
    hosts = entries.where(col("path_lengths").isNotNull()).select(
        col("key").alias("domain"), "path_lengths"
    )
    return (
        urls.select("host", "path")
        .distinct()
        .withColumn("domain", explode(domains))
        .join(hosts, "domain")
        .withColumn("length", explode("path_lengths"))
        .where(length <= F.length("path"))
        .withColumn("rule", concat("domain", left("path", length)))
        .join(entries.select(col("key").alias("rule"), "verdict"), "rule")
        .groupBy("host", "path")
        .agg(
            max_by(
                struct("rule", "verdict"), struct(F.length("rule"), F.length("domain"))
            ).alias("fit")
        )
    )
