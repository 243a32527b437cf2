"""Secrets in texts: wide candidate search, false positives removed by a random forest.

Every word with a long run of key-like characters and a digit is a candidate.
A forest judges it by its length, character transitions, dictionary coverage,
resemblance to a path, the path of its document and the neighbouring words.
The forest is fitted on labelled findings and then applied as an SQL
expression inside the scan.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retcast.llm.forests import class_trees, tree_sql
from retcast.llm.inputs import bind, words_of

MIN_LENGTH = 16
CANDIDATE = r"[A-Za-z0-9+/_.-]{16,}={0,2}"
REDACTED = "[SECRET]"
# Labelled findings that the default forest is fitted on.
N_FINDINGS = 6000

# Parts of identifiers, addresses and placeholders.
DICTIONARY = [
    "access", "account", "admin", "archive", "article", "asset", "build", "cache", "change", "class", "client",
    "com", "config", "content", "data", "default", "demo", "docs", "download", "example", "file", "foo", "html",
    "http", "image", "index", "insert", "key", "latest", "license", "local", "mail", "main", "name", "net",
    "number", "org", "page", "password", "placeholder", "public", "release", "sample", "secret", "server",
    "service", "session", "snapshot", "static", "string", "style", "system", "test", "token", "user", "value",
    "version", "web", "www", "your",
]
SECRET_WORDS = "token|secret|passw|pwd|api.?key|access.?key|auth|bearer|credential|private|signature"
HARMLESS_WORDS = "commit|sha|md5|checksum|digest|hash|uuid|guid|version|revision|etag|integrity|number|card|phone"
HARMLESS_PATHS = "test|example|sample|fixture|docs?/|lock"
# Frequent letter pairs of running text.
PAIRS = "th|he|in|er|an|re|on|at|en|nd|ti|es|or|te|of|ed|is|it|al|ar|st|to|nt|ng|se|ha|as|ou|io|le|ve|co|me|de|hi|ri|ro|ic|ne|ea|ra|ce"

FEATURES = ["length", "transitions", "pairs", "dictionary", "distinct", "digits", "hexadecimal", "uuid", "separators",
            "harmless_path", "assigned", "secret_word", "harmless_word"]


def _features(value: Column, before: Column, path: Column) -> list[Column]:
    """Measures of one candidate, of the words before it and of the document's path."""
    length = F.length(value).cast("double")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    flag = lambda condition: condition.cast("double")
    rest = F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")
    return [
        length,
        share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        share(f"(?i)(?={PAIRS})"),
        1 - F.length(rest) / length,
        F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(64.0)),
        share("[0-9]"),
        flag(value.rlike("^([0-9a-f]+|[0-9A-F]+)$")),
        flag(value.rlike("(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$")),
        share("[/._-]"),
        flag(F.coalesce(path, F.lit("")).rlike(f"(?i){HARMLESS_PATHS}")),
        flag(before.rlike("""[=:]\\s*["']?$""")),
        flag(before.rlike(f"(?i){SECRET_WORDS}")),
        flag(before.rlike(f"(?i){HARMLESS_WORDS}")),
    ]


def candidates(text: Column, path: Column) -> Column:
    """Array of ``(value, features...)`` of a text's candidates, in order.

    The two words before the candidate's word, and what precedes it in its own
    word, are its neighbourhood.  Null and empty texts have none.
    """
    def found(words: Column) -> Column:
        near = F.transform(words, lambda w, i: F.when(
            (F.length(w) >= MIN_LENGTH) & w.rlike("[0-9]") & w.rlike(CANDIDATE),
            F.struct(w.alias("word"), F.concat_ws(" ", F.get(words, i - 2), F.get(words, i - 1)).alias("before"))))
        values = F.transform(F.filter(near, lambda x: x.isNotNull()), lambda x: F.transform(
            F.filter(F.regexp_extract_all(x["word"], F.lit(f"({CANDIDATE})")), lambda v: v.rlike("[0-9]")),
            lambda v: F.struct(v.alias("value"), F.concat_ws(
                " ", x["before"], F.substr(x["word"], F.lit(1), F.position(v, x["word"]) - 1)).alias("before"))))
        return F.transform(F.flatten(values), lambda x: F.struct(
            x["value"].alias("value"), *[f.alias(n) for n, f in zip(FEATURES, _features(x["value"], x["before"], path))]))

    return bind(words_of(text), found)


def labelled_findings(spark: SparkSession, n: int = N_FINDINGS) -> DataFrame:
    """Made-up findings as ``(text, path, label)``: secrets of common formats and look-alikes.

    All values are derived from row numbers by hashing and open nothing.
    """
    hexadecimal = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(F.sha2(F.concat(F.lit("m"), F.col("id")), 512))), "[+/=]", "x")
    number = F.translate(hexadecimal, "abcdef", "012345")
    part = lambda value, start, length: F.substring(value, start, length)
    hex40 = part(hexadecimal, 1, 40)
    uuid = F.concat_ws("-", *[part(hexadecimal, s, k) for s, k in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    secrets = [
        F.concat(F.lit('token = "'), hex40, F.lit('"')), F.concat(F.lit('TOKEN = "'), F.upper(hex40), F.lit('"')),
        F.concat(F.lit("api_key: "), part(mixed, 1, 32)), F.concat(F.lit("AWS_SECRET_ACCESS_KEY="), part(mixed, 1, 40)),
        F.concat(F.lit('password = "'), part(mixed, 5, 18), F.lit('"')),
        F.concat(F.lit("Authorization: Bearer "), part(mixed, 1, 60)), F.concat(F.lit("use ghp_"), part(mixed, 1, 36)),
        F.concat(F.lit("client_secret "), part(hexadecimal, 1, 32)),
        F.concat(F.lit("and then "), part(mixed, 9, 40)),
    ]
    harmless = [
        F.concat(F.lit("commit "), hex40), F.concat(F.lit("checksum sha256:"), hexadecimal),
        F.concat(F.lit('id = "'), uuid, F.lit('"')), F.concat(F.lit("token for request "), uuid),
        F.concat(F.lit("see https://www.example.org/archive/page-"), part(number, 1, 6), F.lit(".html")),
        F.concat(F.lit('token = "your_token_value_'), part(number, 1, 3), F.lit('"')),
        F.concat(F.lit('password = "'), F.repeat(part(number, 1, 1), 20), F.lit('"')),
        F.concat(F.lit("test_user_session_token_v"), part(number, 1, 2)),
        F.concat(F.lit("pay "), part(number, 1, 16)), F.concat(F.lit("token mail"), part(number, 1, 1), F.lit(".example.com")),
        F.concat(F.lit("write to thation."), part(number, 1, 2), F.lit("@mail7.example.com")),
        F.concat(F.lit("release-"), part(number, 1, 1), F.lit(".14.3-snapshot-"), part(number, 3, 8)),
        F.concat(F.lit("the interestinglylongword"), part(number, 1, 2)),
    ]
    kind = F.pmod("id", F.lit(len(secrets) + len(harmless))).cast("int")
    path = F.when(F.col("id") % 7 == 0, F.lit("tests/example.py")).otherwise(F.lit("src/app.py"))
    return spark.range(n).select(
        F.get(F.array(*secrets, *harmless), kind).alias("text"),
        path.alias("path"), (kind < len(secrets)).cast("int").alias("label"))


def fit_secret_forest(findings: DataFrame, n_trees: int = 20, depth: int = 6) -> str:
    """Fit the forest on ``(text, path, label)`` and return the probability as SQL.

    The expression reads the features of a candidate named ``c``.  Every
    candidate of a finding's text carries the finding's label.
    """
    rows = (findings.select("label", F.explode(candidates(F.col("text"), F.col("path"))).alias("c"))
            .select("label", "c.*"))
    train = (VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
             .select("label", "features").coalesce(4).cache())
    model = RandomForestClassifier(numTrees=n_trees, maxDepth=depth, minInstancesPerNode=5, seed=7).fit(train)
    train.unpersist()
    trees = [tree_sql(t, [f"c.{n}" for n in FEATURES]) for t in class_trees(model)]
    return f"({' + '.join(trees)}) / {len(trees)}"


def scan_secrets(docs: DataFrame, forest: str | None = None, text: str = "text", path: str = "source",
                 threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``(value, probability)`` per document.

    A column of that name in ``docs`` is replaced.  ``forest`` comes from
    :func:`fit_secret_forest`; by default it is fitted on
    :func:`labelled_findings`.  Documents without a secret have an empty array.
    """
    forest = forest or fit_secret_forest(labelled_findings(docs.sparkSession))
    docs = docs.drop("secrets")
    judged = docs.withColumn("_candidates", candidates(F.col(text), F.col(path))).withColumn(
        "secrets", F.expr(f"transform(_candidates, c -> named_struct('value', c.value, 'probability', {forest}))"))
    return judged.withColumn("secrets", F.filter("secrets", lambda s: s["probability"] >= threshold)).drop("_candidates")


def redact_secrets(docs: DataFrame, forest: str | None = None, text: str = "text", path: str = "source") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``[SECRET]``."""
    scanned = scan_secrets(docs, forest, text, path)
    clean = F.aggregate("secrets", F.col(text), lambda t, s: F.replace(t, s["value"], F.lit(REDACTED)))
    return scanned.withColumn(text, F.when(F.size("secrets") > 0, clean).otherwise(F.col(text))).select(*docs.columns)
