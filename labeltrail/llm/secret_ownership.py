"""Finding credentials, and telling live ones from examples by who else has them. SQL functions only.

A string that unrelated owners all publish was copied from documentation. One that looks random and
stays with one owner, in however many repositories, is probably real. Only hashes leave the scan.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    inline,
    length,
    lit,
    log2,
    regexp_count,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from labeltrail.functions.rows import alias_columns
from labeltrail.llm.documents import (
    IDENTITY_KEYS,
    apply_text_edits,
    identity_columns,
    text_or_empty,
)
from labeltrail.llm.spans import find_spans, merge, replace_spans
from labeltrail.operators.joins import lookup
from labeltrail.sources.scratch import stage

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"

# Base kinds are always reported. The looser kinds after them are reported only when judged live.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "url_password", "opaque")

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
HEX_RUN_PATTERN = r"[0-9a-f]{16,}"
URL_PASSWORD_PATTERN = r"://[^\s:/@]++:([^\s:/@]{8,}+)(?=@)"
OPAQUE_TOKEN_PATTERN = r"(?<![\w-])[\w-]{20,}"

# Words and runs by which authors mark a value as made up.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|xxxx|123456|abcdefg"
)
MIN_BITS_PER_CHARACTER = 3.0


@dataclass(frozen=True)
class ExampleThresholds:
    """A value is an example from this many owners, or from this many repositories of at least two owners."""

    owners: int = 3
    repositories: int = 100


def _entropy(value: Column) -> Column:
    def add(total: Column, character: Column) -> Column:
        share = 1 - length(replace(value, character)) / length(value)
        return total - share * log2(share)

    return aggregate(array_distinct(split(value, "")), lit(0.0), add)


def _looks_random(value: Column) -> Column:
    """Whether digits, capitals and small letters alternate as they do in generated keys, and not in names."""
    runs = regexp_count(value, lit("[0-9]+|[A-Z]+|[a-z]+"))
    return value.rlike("^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])") & (
        20 * runs >= 9 * length(value)
    )


def _find_candidate_secrets(text: Column, whole_assignments: bool) -> Column:
    def conceal(span: Column) -> Column:
        value = span["value"]
        looks_live = ~value.rlike(f"{PLACEHOLDER_PATTERN}|^[0-9]+$") & (
            _entropy(value) >= MIN_BITS_PER_CHARACTER
        )
        hashed = span.dropFields("value").withField("secret_sha256", sha2(value, 256))
        return hashed.withField("looks_live", looks_live)

    found = concat(
        find_spans(
            text,
            "assign",
            ASSIGNMENT_PATTERN,
            lambda value: length(value) >= MIN_ASSIGNED_LENGTH,
            2,
            whole_assignments,
        ),
        find_spans(text, "access", ACCESS_KEY_PATTERN),
        find_spans(text, "hex", HEX_RUN_PATTERN),
        find_spans(text, "url_password", URL_PASSWORD_PATTERN, group=1),
        find_spans(text, "opaque", OPAQUE_TOKEN_PATTERN, _looks_random),
    )
    return transform(found, conceal)


def classify_by_ownership(
    sightings: DataFrame, spread: ExampleThresholds = ExampleThresholds()
) -> DataFrame:
    """Per ``secret_sha256``: its distinct owners and repositories, and the verdict that follows."""
    secret = ("secret_sha256", "looks_live")
    owners = col("n_owners")
    repositories = col("n_repositories")
    is_copied = (owners >= spread.owners) | (
        (owners > 1) & (repositories >= spread.repositories)
    )
    verdict = (
        when(is_copied, EXAMPLE).when(col("looks_live"), LIVE).otherwise(PLACEHOLDER)
    )
    return (
        sightings.select(*secret, "owner", "repository")
        .distinct()
        .groupBy(*secret, "owner")
        .count()
        .groupBy(*secret)
        .agg(*alias_columns(n_owners=count("*"), n_repositories=F.sum("count")))
        .select("secret_sha256", verdict.alias("verdict"), owners, repositories)
    )


def _scan(
    docs: DataFrame, owner: str, repository: str, whole_assignments: bool = False
) -> DataFrame:
    candidates = _find_candidate_secrets(text_or_empty(), whole_assignments)
    columns = alias_columns(
        owner=col(owner), repository=col(repository), candidates=candidates
    )
    return stage(docs.select(*identity_columns(), *columns))


def _build_findings(scanned: DataFrame, spread: ExampleThresholds) -> DataFrame:
    sightings = scanned.select(
        *IDENTITY_KEYS, "owner", "repository", inline("candidates")
    )
    finding = struct(
        "start", "end", "kind", "secret_sha256", "verdict", "n_owners", "n_repositories"
    )
    return (
        lookup(sightings, classify_by_ownership(sightings, spread), ["secret_sha256"])
        .filter(col("kind").isin(*BASE_KINDS) | (col("verdict") == LIVE))
        .groupBy(*IDENTITY_KEYS)
        .agg(sort_array(collect_set(finding)).alias("findings"))
    )


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    spread: ExampleThresholds = ExampleThresholds(),
    whole_assignments: bool = True,
) -> DataFrame:
    """Each row's ``findings``: spans in order, with kind, hash, verdict and numbers of owners and repositories.

    By default each document stands for a repository of its source. Kinds may overlap. The span of
    an assignment starts at its keyword, or without ``whole_assignments`` at its value; the hash is that
    of the value either way. Null and empty texts have no findings. A null owner or repository counts
    as one more, and repeated rows add none.
    """
    scanned = _scan(docs, owner, repository, whole_assignments)
    joined = lookup(
        scanned.select(*IDENTITY_KEYS),
        _build_findings(scanned, spread),
        IDENTITY_KEYS,
        "left",
    )
    return joined.select("doc_id", coalesce("findings", array()).alias("findings"))


def mask_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    spread: ExampleThresholds = ExampleThresholds(),
) -> DataFrame:
    """All documents, with ``[EXAMPLE]`` for each widely copied finding and ``[SECRET]`` for any other.

    Examples go too, since a leaked key can also spread widely. Texts without findings stay as they are, null included.
    Of an assignment, only the value is masked. A column called ``n_chars`` is set to a masked text's new length.
    """

    def marker(finding: Column) -> Column:
        return when(finding["verdict"] == EXAMPLE, "[EXAMPLE]").otherwise("[SECRET]")

    findings = stage(_build_findings(_scan(docs, owner, repository), spread))
    return apply_text_edits(
        docs, findings, lambda text: replace_spans(text, merge(col("findings")), marker)
    )
