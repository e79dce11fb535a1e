"""URL filtering with explicit allow and block rules, falling back to host reputation."""

import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from zonecast.llm import shrinkage
from zonecast.llm.frames import LookupTable, or_empty

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. Pass the full Public Suffix List for complete coverage.
MULTI_LABEL_SUFFIXES = (
    "ac.jp ac.uk co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.hk com.mx "
    "com.sg com.tr com.tw edu.au gov.au gov.uk ne.jp net.au net.cn or.jp org.au org.cn org.uk"
).split()

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"^([0-9.]+|\[.*\])$"
_HOST_LEVELS = ("suffix", "domain", "name")


@dataclass(frozen=True)
class Rule:
    """Allows or blocks URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"a rule needs the verdict {ALLOW} or {BLOCK} and a host in lower case"
            )

    def __str__(self) -> str:
        return self.host + self.path

    @property
    def precedence(self) -> tuple[int, int, bool]:
        """Sort key that prioritises the longest rule, then the longest host, then block over allow."""
        return len(str(self)), len(self.host), self.verdict == BLOCK

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: str | Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    host = regexp_extract(or_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: str | Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(or_empty(url), _HOST_AND_PATH_PATTERN, 2)


def _normalise_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot so they cannot be used to bypass a host's reputation."""
    return regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "").alias("name")


def _with_suffix_and_domain(
    hosts: DataFrame, compound_suffixes: Collection[str]
) -> DataFrame:
    """Add the public ``suffix`` and registered ``domain`` of each ``name``. IP addresses share one suffix."""
    hostname = col("name")

    def get_last_labels(num_labels: int) -> Column:
        return substring_index(hostname, ".", -num_labels)

    suffix = get_last_labels(1)
    domain = get_last_labels(2)
    for num_labels in sorted(
        {known_suffix.count(".") + 1 for known_suffix in compound_suffixes}
    ):
        has_known_suffix = get_last_labels(num_labels).isin(
            [
                known_suffix
                for known_suffix in compound_suffixes
                if known_suffix.count(".") + 1 == num_labels
            ]
        )
        suffix = when(has_known_suffix, get_last_labels(num_labels)).otherwise(suffix)
        domain = when(has_known_suffix, get_last_labels(num_labels + 1)).otherwise(
            domain
        )
    is_ip_address = hostname.rlike(_IP_ADDRESS_PATTERN)
    return hosts.withColumns(
        {
            "suffix": when(is_ip_address, "(address)").otherwise(suffix),
            "domain": when(is_ip_address, hostname).otherwise(domain),
        }
    )


def host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute ``labelled_pages``, posterior ``bad_rate`` and its lower bound ``bad_rate_at_least`` per host ``name``.

    ``outcomes`` has one row per page, with its ``url`` and a ``bad`` flag that is null if unlabelled. Rates
    are shrunk hierarchically from host to registered domain to suffix, so a new subdomain inherits its
    domain's reputation. URLs without a host are excluded.
    """
    is_bad = col("bad").cast("boolean")
    by_host = (
        outcomes.select(_normalise_host(extract_host("url")), "bad")
        .where(col("name") != "")
        .groupBy("name")
    )
    host_counts = by_host.agg(
        count(is_bad).alias("trials"), count_if(is_bad).alias("hits")
    )
    return shrinkage.compute_posteriors(
        _with_suffix_and_domain(host_counts, compound_suffixes), _HOST_LEVELS
    ).select(
        "name",
        col("trials").cast("long").alias("labelled_pages"),
        col("rate").alias("bad_rate"),
        shrinkage.wilson_lower_bound(
            col("rate"), col("certainty") + 1, confidence
        ).alias("bad_rate_at_least"),
    )


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the highest-precedence ``rule`` and ``verdict`` for a row's host and path, or null if none matches."""
    matches = (
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(str(rule)), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: rule.precedence, reverse=True)
    )
    return coalesce(*matches, lit(None)).cast("struct<rule: string, verdict: string>")


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return one row per page with its id, ``host``, ``path``, ``rule``, ``verdict`` and host reputation.

    A matching rule takes precedence. Otherwise, a page is blocked if its host's bad rate exceeds
    ``max_bad_rate`` at the given ``confidence`` level. See :func:`host_reputation` for the ``outcomes`` schema.

    Null URLs and URLs without ``://`` have an empty host and path and no reputation, and are allowed. If
    ``outcomes`` is empty, only rules can block a page. Duplicate rows and null ids are classified normally,
    and other columns are ignored.
    """
    parsed = pages.select(
        col(id_column).alias("id"),
        extract_host(url_column).alias("host"),
        extract_path(url_column).alias("path"),
    )
    unlabelled = pages.select(
        or_empty(url_column).alias("url"), lit(None).cast("boolean").alias("bad")
    )
    labelled = outcomes.select(or_empty("url").alias("url"), col("bad").cast("boolean"))
    reputation = LookupTable(
        host_reputation(labelled.unionByName(unlabelled), confidence, compound_suffixes)
    )

    with_reputation = reputation.onto(
        parsed.select("*", _normalise_host(col("host"))), ["name"], spread_by="id"
    )
    reputation_verdict = when(col("bad_rate_at_least") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return with_reputation.withColumn("winner", _best_matching_rule(rules)).select(
        col("id").alias(id_column),
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", reputation_verdict).alias("verdict"),
        "labelled_pages",
        "bad_rate",
        "bad_rate_at_least",
    )
