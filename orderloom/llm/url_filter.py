"""URL filtering by explicit rules, falling back to gradient-boosted trees on lexical features for unmatched URLs.

Everything runs in the JVM, and classification requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    translate,
    when,
)

from orderloom.llm.columns import row_struct
from orderloom.llm.labels import MAX_TRAINING_ROWS, sample_by_hash
from orderloom.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Suffixes to target-encode by block rate, each mapped to its source URL component and extraction regex.
SUFFIXES = {
    "top_level_domain": ("host", r"(?<![^.])[^.]*+\z"),
    "domain": ("host", r"(?<![^.])([^.]*+\.)?[^.]*+\z"),
    "site": ("host", r"(?<![^.])([^.]*+\.){0,2}[^.]*+\z"),
    "file_type": ("path", r"\.[^./]*+\z"),
}
# Pseudo-count used to smooth each suffix's block rate toward the global rate.
SUFFIX_PRIOR = 20
# Training features use out-of-fold suffix counts to avoid target leakage.
FOLDS = 5
TRAINING_PARTITIONS = 4


@dataclass(frozen=True)
class Rule:
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the text after the first `://` up to `/`, `?`, `#` or the end, lowercasing A-Z. Empty if absent."""
    ascii_uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return translate(
        _extract_url_part(url, 1), ascii_uppercase, ascii_uppercase.lower()
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?`, `#` or the end. Empty if the URL has no `://`."""
    return _extract_url_part(url, 2)


def match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return a struct of the longest matching `rule` and its `verdict`, or null if none match. Block rules win ties."""
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        best_match = best_match.when(
            is_match,
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
    return best_match


def label_by_rules(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Return `url` and `blocked` (1 or 0) for pages that match a rule, for use when no other labels are available."""
    verdict = match_longest_rule(rules, col("host"), col("path"))["verdict"]
    return (
        pages.select(*_parse_url(url_col))
        .select("url", (verdict == BLOCK).cast("int").alias("blocked"))
        .dropna()
    )


@dataclass(frozen=True)
class UrlClassifier:
    trees: GBTClassificationModel | None
    """None if the training data had fewer than two classes."""
    suffix_counts: DataFrame
    """Total (`urls`) and `blocked` counts per `kind`, `suffix` and `fold`. At most four rows per training URL."""
    blocked_share: float

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        num_trees: int = 20,
        max_depth: int = 4,
    ) -> "UrlClassifier":
        """Train on at most `max_training_rows` distinct URLs, given as two columns: a URL and 1 (blocked) or 0.

        Rows with nulls are ignored, and a URL with conflicting labels counts as blocked. With no labels, the
        classifier blocks nothing.
        """
        distinct_urls = (
            labelled_urls.toDF("url", "label")
            .dropna()
            .groupBy("url")
            .agg(F.max("label").cast("int").alias("label"))
        )
        sample = materialize(
            sample_by_hash(materialize(distinct_urls), "url", max_training_rows)
        )
        sample = sample.repartition(TRAINING_PARTITIONS).select(
            *_parse_url("url"), "label"
        )
        sample = _with_suffixes(sample).withColumn("fold", pmod(F.hash("url"), FOLDS))
        counts = materialize(
            sample.unpivot(["fold", "label"], list(SUFFIXES), "kind", "suffix")
            .groupBy("kind", "suffix", "fold")
            .agg(count("*").alias("urls"), F.sum("label").alias("blocked"))
        )
        block_rate = sample.agg(avg("label")).first()[0] or 0.0
        if block_rate in (0, 1):
            return cls(None, counts, block_rate)

        out_of_fold_counts = counts.withColumn(
            "fold", explode(array_remove(lit(list(range(FOLDS))), col("fold")))
        )
        features = materialize(
            _with_features(sample, out_of_fold_counts, block_rate, "fold").select(
                "features", "label"
            )
        )
        estimator = GBTClassifier(
            maxIter=num_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            minInstancesPerNode=5,
            seed=0,
        )
        return cls(estimator.fit(features), counts, block_rate)

    def with_block_score(self, parsed_df: DataFrame) -> DataFrame:
        """Add `block_score`, the probability that a URL should be blocked. Requires `url`, `host` and `path` columns."""
        if self.trees is None:
            return parsed_df.withColumn("block_score", lit(float(self.blocked_share)))
        scored_df = self.trees.transform(
            _with_features(
                _with_suffixes(parsed_df), self.suffix_counts, self.blocked_share
            )
        )
        return scored_df.select(
            *parsed_df.columns,
            vector_to_array(col("probability"))[1].alias("block_score"),
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` (or null), `block_score` and `verdict` to each row.

    A matching rule determines the verdict. Otherwise the URL is blocked only if its score is strictly above the
    threshold. Null URLs are scored as empty strings. Null URLs and those without `://` have no host, path or rule.
    Each row is classified independently, including duplicates, with no limit on URL length. Other columns pass
    through unless an output column of the same name overwrites them. Empty input produces empty output.
    """
    scored_df = classifier.with_block_score(
        pages.select(row_struct(), *_parse_url(url_col))
    )
    classified_df = scored_df.withColumn(
        "fit", match_longest_rule(rules, col("host"), col("path"))
    ).withColumns(
        {
            "rule": col("fit.rule"),
            "verdict": coalesce(
                "fit.verdict",
                when(col("block_score") > threshold, BLOCK).otherwise(ALLOW),
            ),
        }
    )
    row = col("row")
    for name in "host", "path", "rule", "verdict", "block_score":
        row = row.withField(name, col(name))
    return classified_df.select(row.alias("row")).select("row.*")


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the model features derived from the URL string alone, keyed by name."""

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    query = regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)
    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&;]+"),
    }


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the text's characters, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    return when(text == "", 0.0).otherwise(
        aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)


def _parse_url(url_col: str) -> list[Column]:
    url = make_valid_utf8(coalesce(col(url_col), lit("")))
    return [
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    ]


def _with_suffixes(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumns(
        {
            kind: regexp_extract(part, pattern, 0)
            for kind, (part, pattern) in SUFFIXES.items()
        }
    )


def _with_features(
    df: DataFrame, suffix_counts: DataFrame, block_rate: float, *extra_keys: str
) -> DataFrame:
    features = list(lexical_features(col("url"), col("host"), col("path")).values())
    for kind in SUFFIXES:
        smoothed_rate = (F.sum("blocked") + SUFFIX_PRIOR * block_rate) / (
            F.sum("urls") + SUFFIX_PRIOR
        )
        grouped_counts = suffix_counts.filter(col("kind") == kind).groupBy(
            col("suffix").alias(kind), *extra_keys
        )
        df = df.join(
            broadcast(grouped_counts.agg(smoothed_rate.alias(f"{kind}_share"))),
            [kind, *extra_keys],
            "left",
        )
        features.append(coalesce(f"{kind}_share", lit(block_rate)))
    return df.withColumn(
        "features",
        array_to_vector(array(*(feature.cast("double") for feature in features))),
    )
