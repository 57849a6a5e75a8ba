"""Finds secrets in texts: keys, tokens and passwords.

A pattern finds candidates: long runs of letters and digits, whatever is assigned to a name such as ``password``, and
passwords in addresses. Most of them are no secrets
but card numbers, commit ids, file names, placeholders or plain words. A random forest removes these. It
judges a candidate by its length, how its characters change, how much of it is made of dictionary
words, the path of its source and the words before it, and is trained on labelled findings.

Everything is a column expression. The trained trees become one as well, so a scan reads
each text once and moves no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add
from uuid import uuid4

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.session import materialize
from creditlens.sources import read_table

VALUE = "[A-Za-z0-9_+/-]{16,}"

# How keys of some well-known issuers begin.
ISSUERS = "AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk_live_|xox[abp]-"

CREDENTIAL_NAMES = "pass|pwd|secret|token|key|auth|bearer|credential"

# A name, the assignment after it, and the kind of credential that may come first.
ASSIGNED = r"""[\p{L}_]++["']?\s{0,2}[:=]\s{0,2}["']?(?:(?:Bearer|Basic) )?"""
LOGIN = "://[^\\s:/@]{1,64}:"
ANY_VALUE = r"""[^\s"'<>]{5,}[^\s"'<>.,;:)\]}]"""

CANDIDATE = "|".join(
    [
        # Anything of six characters or more that is assigned to the name of a credential.
        rf"""(?<![\p{{L}}_])(?=[\p{{L}}_]{{1,40}}+["']?\s{{0,2}}[:=])(?=[\p{{L}}_]*?(?i:{CREDENTIAL_NAMES})){ASSIGNED}{ANY_VALUE}""",
        # The password of an address with a login.
        rf"{LOGIN}[^\s/@]{{6,128}}(?=@|\z)",
        # A long value with a digit or an issuer's mark, and the name before it with what stands between them.
        r"""(?:(?<![\p{L}_])[\p{L}_]{1,40}["']?\s{0,2}[:=]?\s{0,2}["']?)?"""
        rf"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9]|{ISSUERS}){VALUE}",
    ]
)

DIGEST_NAMES = "commit|sha|md5|hash|digest|checksum|revision|uuid|id$"
SAMPLE_PATHS = "(^|[/_.-])(tests?|docs?|examples?|samples?|fixtures?)($|[/_.-])"

# Words that names, addresses and placeholders are made of.
DICTIONARY = (
    "access account api app article auth blog change client code com config customer data date demo "
    "dummy example file final form here html http image index info insert item key login long name news "
    "number order org page password photo placeholder post product profile report sample secret "
    "section service session some story street test text the title token update user value version "
    "video with word www your"
)

FEATURES = (
    "length", "digits", "capitals", "marks", "variety", "changes", "syllables", "dictionary", "issuer",
    "named_credential", "named_digest", "assigned", "quoted", "sample_path", "login", "lone_word",
)

# Everyday words, for made-up passwords and for plain words that stand after the name of a credential.
EVERYDAY = (
    "anchor basket bridge butter candle carpet cloud copper correct dragon engine family flower forest "
    "garden hammer horse island jacket kitchen ladder lemon market meadow monkey mountain needle ocean "
    "orange paper pencil pepper planet pocket purple rabbit river rocket saddle salmon school silver "
    "spring staple stone summer sunset table thunder ticket tiger tunnel valley velvet village window "
    "winter yellow required optional hidden unknown missing invalid string nothing important"
)

MOST_FINDINGS = 20_000
"""About how many labelled findings the forest is trained on at most."""

TREES = 20
DEPTH = 6


def value_of(found: Column) -> Column:
    """The value of a candidate, without what stands before it."""
    assigned = F.regexp_extract(found, f"^(?:{LOGIN}|{ASSIGNED})(.+)$", 1)
    return F.when(assigned != "", assigned).otherwise(F.regexp_extract(found, f"({VALUE})$", 1))


def describe(found: Column, path: Column) -> list[Column]:
    """The ``FEATURES`` of a candidate, given with the text before it, as the pattern finds it."""
    value = value_of(found)
    before = F.substring(found, F.lit(1), F.length(found) - F.length(value))
    name = F.lower(F.regexp_extract(before, r"^[\p{L}_]*", 0))
    length = F.length(value)

    def share(pattern: str, of: Column = value) -> Column:
        return F.regexp_count(of, F.lit(pattern)) / length

    words = "|".join(sorted(DICTIONARY.split(), key=len, reverse=True))
    columns = (
        length.cast("double"),
        share("[0-9]"),
        share("[A-Z]"),
        share("[^A-Za-z0-9]"),
        F.size(F.array_distinct(F.split(F.lower(value), ""))) / length,
        share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"),
        share("[b-df-hj-np-tv-z](?=[aeiou])", F.lower(value)),
        1 - F.length(F.regexp_replace(F.lower(value), words, "")) / length,
        value.rlike(f"^({ISSUERS})").cast("double"),
        name.rlike(CREDENTIAL_NAMES).cast("double"),
        name.rlike(DIGEST_NAMES).cast("double"),
        before.rlike("[:=]").cast("double"),
        before.rlike("[\"']$").cast("double"),
        F.coalesce(F.lower(path).rlike(SAMPLE_PATHS), F.lit(False)).cast("double"),
        before.startswith("://").cast("double"),
        value.rlike(r"^\p{Lu}?(\p{Ll}*|\p{Lu}*)$").cast("double"),
    )
    return [column.alias(name) for column, name in zip(columns, FEATURES, strict=True)]


def example_findings(spark: SparkSession, rows: int = 8000) -> DataFrame:
    """Made-up labelled findings (``found``, ``path``, ``is_secret``) of the usual kinds, to start from.

    Random characters come from hashes of row numbers. Labels of a team's own reviewed findings are better.
    """
    hexadecimal = "sha2(concat('finding', id), 256)"
    mixed = f"translate(base64(unhex({hexadecimal})), '+/=', 'xYz')"
    digits = f"translate({hexadecimal}, 'abcdef', '123456')"
    words = f"split('{EVERYDAY}', ' ')"
    one, two, three, four = (f"{words}[cast(conv(substr({hexadecimal}, {k}, 4), 16, 10) as int) % size({words})]" for k in (1, 5, 9, 13))
    sign = f"substr('!&$#*%?+', 1 + cast(conv(substr({hexadecimal}, 20, 1), 16, 10) as int) % 8, 1)"
    base32 = f"substr(translate(upper({mixed}), '0189', 'GTQK'), 1, 16)"
    secrets = [
        f"""concat('token = "', substr({hexadecimal}, 1, 40))""",
        f"concat('password=', substr({hexadecimal}, 1, 16 + id % 9))",
        f"concat('AKIA', {base32})",
        f"concat('with AKIA', {base32})",
        f"concat('key AKIA', translate({base32}, '234567', 'BCDFHJ'))",
        f"concat('api_key: ', substr({mixed}, 1, 32))",
        f"concat('secret=\\'', substr({mixed}, 1, 20 + id % 20))",
        f"concat('Bearer ', {mixed})",
        f"concat('use ghp_', substr({mixed}, 1, 36))",
        f"concat('password=\"', {one}, id % 100, {sign})",
        f"concat('pwd: ', initcap({one}), {sign}, id % 1000)",
        f"concat('secret=', {one}, {two}, {three}, {four})",
        f"concat('passwort = ', substr({mixed}, 1, 8 + id % 7))",
        f"concat('://admin:', substr({mixed}, 1, 8 + id % 7))",
        f"concat('://user:', {one}, {two}, id % 10)",
    ]
    others = [
        f"concat('number ', substr({digits}, 1, 16))",
        f"concat('AKIRA-', upper(substr({hexadecimal}, 1, 4)), '-RELEASE-2', id % 10)",
        f"substr({digits}, 1, 16 + id % 8)",
        f"concat('commit ', substr({hexadecimal}, 1, 40))",
        f"concat('sha: ', {hexadecimal})",
        f"concat('id=', substr({hexadecimal}, 1, 8), '-', substr({hexadecimal}, 9, 4), '-', substr({hexadecimal}, 13, 12))",
        "concat('see /news/202', id % 10, '/some-long-article-title-', id)",
        "concat('file user_profile_image_', id)",
        "concat('password=your_password_here_', id % 100)",
        f"concat('password: ', {one})",
        f"concat('key = ', {one})",
        f"concat('secret: ', initcap({one}))",
        f"concat('token: \"', {one})",
        f"concat('key: ', {one}, '-', {two})",
        "element_at(array('password=********', 'passwd: xxxxxxxx', 'token=${TOKEN}', 'secret: {{secret}}', 'key=config.key', 'auth: request.user'), cast(1 + id % 6 as int))",
    ]
    kinds = F.array(*(F.expr(kind) for pair in zip(secrets, others) for kind in pair))
    # Some stand in folders of samples, where they are no secrets.
    kind, sample = F.col("id") % len(secrets + others), F.col("id") % 17 < 2
    found = F.element_at(kinds, (kind + 1).cast("int"))
    return spark.range(rows).select(
        F.when(F.col("id") % 5 == 0, F.upper(found)).otherwise(found).alias("found"),
        F.when(sample, F.lit("tests/sample.txt")).otherwise(F.lit("notes/page.txt")).alias("path"),
        ((kind % 2 == 0) & ~sample).alias("is_secret"),
    )


def _tree_expression(node: object, features: Column) -> Column:
    """A node of a trained tree as an expression: the share of secrets in the leaf reached."""
    if node.subtreeDepth() == 0:
        counts = list(node.impurityStats().stats())
        return F.lit(counts[1] / sum(counts))
    split = node.split()
    low, high = (_tree_expression(child, features) for child in (node.leftChild(), node.rightChild()))
    return F.when(features[FEATURES[split.featureIndex()]] <= split.threshold(), low).otherwise(high)


def secret_finder(
    findings: DataFrame, most: int = MOST_FINDINGS, trees: int = TREES, depth: int = DEPTH
) -> Callable[[Column | str, Column | str], Column]:
    """Train on ``findings`` a column function from a text and its path to the candidates found there.

    ``findings`` holds ``found`` (the value with the name before it, as in the text), ``path`` and
    ``is_secret``; of more than ``most``, about that many are chosen by a hash. Both labels must occur.

    The result is an array of structs: ``value`` and ``score``, the probability that it is a
    secret. A null or empty text has none, and a null path is one that says nothing. A
    value that occurs several times is listed each time.
    """
    labelled = findings.where("found is not null and is_secret is not null").select("found", "path", "is_secret")
    labelled = materialize(labelled, "labelled")
    share = int(min(1.0, most / max(labelled.count(), 1)) * (1 << 30))
    chosen = labelled.where(F.pmod(F.xxhash64("found", "path"), F.lit(1 << 30)) < share)
    rows = chosen.select(F.col("is_secret").cast("double").alias("label"), *describe(F.col("found"), F.col("path")))
    rows = materialize(rows, "findings")  # training reads them many times
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1).fit(rows.select("label", "features"))
    roots = [tree.rootNode() for tree in forest._java_obj.trees()]

    def judge(candidate: Column) -> Column:
        score = reduce(add, (_tree_expression(root, candidate) for root in roots)) / len(roots)
        return F.struct(candidate["value"].alias("value"), score.alias("score"))

    def find(text: Column | str, path: Column | str) -> Column:
        text, path = (F.col(c) if isinstance(c, str) else c for c in (text, path))
        found = F.coalesce(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), F.array().cast("array<string>"))
        described = F.transform(found, lambda x: F.struct(value_of(x).alias("value"), *describe(x, path)))
        return F.transform(described, judge)

    return find


def places_of(text: Column, values: Column) -> Column:
    """Where each of ``values`` begins in ``text``, from 1; they stand there in this order without overlap."""

    def step(found: Column, value: Column) -> Column:
        place = F.call_function("locate", value, text, found["next"])
        return F.struct(F.concat(found["places"], F.array(place)).alias("places"), (place + F.length(value)).alias("next"))

    start = F.struct(F.array().cast("array<int>").alias("places"), F.lit(1).alias("next"))
    return F.aggregate(values, start, step, lambda found: found["places"])


def secrets_in(candidates: Column | str, threshold: float = 0.5) -> Column:
    """The candidates that are more likely a secret than not."""
    return F.filter(candidates, lambda x: x["score"] >= threshold)


def redact(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with every occurrence of the values of ``secrets`` replaced, longest first."""
    values = F.reverse(F.array_sort(F.transform(secrets, lambda x: F.struct(F.length(x["value"]), x["value"].alias("value")))))
    return F.aggregate(values, text, lambda left, x: F.replace(left, x["value"], F.lit(mask)))


def mask_secrets(docs: DataFrame, find: Callable[[Column | str, Column | str], Column]) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked and ``n_chars``, if there, brought up to date.

    ``source`` serves as the path, if there. All rows and columns stay.
    """
    found, names = f"secrets_{uuid4().hex}", docs.columns
    path = F.col("source") if "source" in names else F.lit(None).cast("string")
    docs = docs.withColumn(found, secrets_in(find("text", path)))
    any_found = F.size(found) > 0
    docs = docs.withColumn("text", F.when(any_found, redact(F.col("text"), F.col(found))).otherwise(F.col("text")))
    if "n_chars" in names:
        docs = docs.withColumn("n_chars", F.when(any_found, F.length("text")).otherwise(F.col("n_chars")))
    return docs.select(*names)


def report_secrets(docs: DataFrame, find: Callable[[Column | str, Column | str], Column]) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``, ``source``): its candidates and secrets in number, a digest and the place of each secret."""
    docs = docs.select("doc_id", "text", find("text", "source").alias("candidates"))
    # All candidates are placed, as each is searched for after the one before it.
    places = places_of(F.col("text"), F.col("candidates.value"))
    placed = F.zip_with("candidates", places, lambda x, place: F.struct(place.alias("position"), x["value"].alias("value"), x["score"].alias("score")))
    docs = docs.withColumn("secrets", secrets_in(placed))
    described = F.transform(
        "secrets",
        lambda x: F.struct(
            x["position"].alias("position"),
            F.length(x["value"]).alias("length"),
            F.sha2(x["value"], 256).alias("sha256"),
            x["score"].alias("score"),
        ),
    )
    return docs.select(
        "doc_id", F.size("candidates").alias("n_candidates"), F.size("secrets").alias("n_secrets"), described.alias("secrets")
    )


def secret_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """The secrets of every document of the dataset, with their places."""
    return report_secrets(read_table(spark, table_dir, "documents"), secret_finder(example_findings(spark)))
