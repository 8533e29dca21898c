"""Find credentials in texts, and let a random forest remove the false positives.

Candidates are values assigned to a name such as ``token`` or ``password``, of
any length and with any signs, passwords in links, private key blocks, and long
runs of letters, digits and a few signs. Each is described by its length, its
mix of characters and how they follow each other, the share of it that a
dictionary of common words covers, its path, and the words around it. A random
forest trained on labelled findings decides which are credentials.

Without labelled findings, ``context_label`` makes some: key blocks, known key
formats and random-looking values assigned to such a name are credentials; plain
words, numbers, versions, dates, links and addresses are none. What is less clear gets
no label. The forest then judges all candidates, also those that it learned from.

Findings say where a credential stands (``start`` and ``length``, in characters) and hold
its checksum, never the credential itself, so that stored findings give nothing away.

Defined results: null and empty texts have no candidates; a null path has no
path features; repeated rows give repeated findings; an empty table gives none.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slitflow.llm.batches import map_texts
from slitflow.session import checkpoint_dir

LONG = 16
# Long runs; dots join the parts of one token, and = only pads its end.
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_.=-]{16})[A-Za-z0-9+/_-]++(?:\.[A-Za-z0-9+/_-]++)*+"
                 r"(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----([^-]+(?:-(?!----)[^-]*)*)-----END")
LINK_PASSWORD = re.compile(r"://(?:[^\s/:@\"']*:)?([^\s/@\"']+)@")
# A name up to its value: token = , "token": , TOKEN=, --token=, Authorization: Bearer
NAMED = re.compile(r"(?<![\w.-])([\w.-]++)\\?[\"'`]?\]?[ \t]*(?:=>|:=|={1,3}|:)[ \t]*(?![ \t])")
SCHEME = re.compile(r"(?i)[\"']?(?:bearer|basic|token|digest)[ \t]+")
VALUE = re.compile(r"(?![a-z][a-z0-9+.-]*://)(?:\\[\"'](?P<escaped>[^\"'\\\n]+)"
                   r"|(?P<q>[\"'`])(?:(?P=q){2})?+(?![a-z][a-z0-9+.-]*://)(?P<quoted>(?:(?!(?P=q))[^\\\n]|\\.)+)"
                   r"|(?P<bare>[^\s\"'`\\]+))")
# Names under which credentials are stored; the first four also name much else.
SECRET_NAMES = ("api", "auth", "key", "private", "apikey", "authorization", "bearer", "credential", "credentials", "pass",
                "passphrase", "passwd", "password", "pwd", "secret", "token")
TEST_PATHS = ("demo", "doc", "example", "fixture", "mock", "sample", "test")
KEY_FORMATS = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}$|gh[opsur]_\w{30,}$|github_pat_\w{30,}$|glpat-[\w-]{20,}$|xox[abeoprs]-[\w-]{16,}$"
                         r"|AIza[\w-]{35}$|[prs]k_(?:live|test)_\w{16,}$|sk-[\w-]{20,}$|eyJ[\w-]+\.[\w-]+\.[\w-]*$")
_NAME = re.compile(r"([\w.-]+)[^A-Za-z]*$")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PLAIN_WORDS = re.compile(r"[+/_.=-]*(?:(?:[A-Z]?[a-z]{2,}|[A-Z]{2,}|[A-Za-z](?![A-Za-z]))[+/_.=-]*)+$")
_NUMBER = re.compile(r"[0-9+/_.=-]+$")
_EXPRESSION = re.compile(r"[\s(){}<>\[\]]|^[$%]|\*{3}|\.{3}|(?i:x{4})")  # calls, variables and placeholders
# Parts of identifiers, versions and times: words and numbers with at most one change between them.
_PLAIN_PART = re.compile(r"(?:[0-9]{1,4}T?[0-9]{0,6}Z?|[A-Za-z]*[0-9]{0,4}|[0-9]{1,4}[A-Za-z]{1,2})$")
PASSWORD_NAMES = ("pass", "passphrase", "passwd", "password", "pwd", "secret", "credential", "credentials")
MASK = "[removed]"


def looks_random(value: str) -> bool:
    """Whether a value holds a part that is no word, number, version or time."""
    return any(not _PLAIN_PART.match(part) for part in re.findall("[A-Za-z0-9]+", value))


def secret_name(before: str) -> str | None:
    """The last of SECRET_NAMES in the name that stands before a value, as in ``dbPassword`` or ``API_KEY``."""
    name = _NAME.search(before)
    parts = [p.lower() for p in _NAME_PARTS.findall(name[1])] if name else []
    return max((p for p in parts if p in SECRET_NAMES), key=SECRET_NAMES.index, default=None)


def spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind (block, named, link or run) of all candidates, in order and without overlaps."""
    found = []
    for m in KEY_BLOCK.finditer(text):
        found.append((*m.span(1), "block"))
    bound = len(text)
    for m in reversed([m for m in NAMED.finditer(text) if secret_name(m[1])]):
        scheme = SCHEME.match(text, m.end())
        value = VALUE.match(text, scheme.end() if scheme else m.end(), bound)
        if not value:
            continue
        start, end = value.span(value.lastgroup)
        inside = end == bound < len(text)  # another name and its value stand inside this one
        bound = start
        if inside:
            continue
        if value.lastgroup == "bare":
            if text[max(0, m.start() - 1):m.start()] in ("?", "&"):  # a link's parameter
                end = start + len(re.split("[&#]", text[start:end], maxsplit=1)[0])
            closing = ".,;" if re.search(r"[(\[{]", text[start:end]) else ".,;)]}"
            end = start + len(text[start:end].rstrip(closing))
        if end > start:
            found.append((start, end, "named"))
    found += [(*m.span(1), "link") for m in LINK_PASSWORD.finditer(text)]
    found += [(*m.span(), "run") for m in RUN.finditer(text) if m.end() - m.start() >= LONG]
    rank = {"block": 0, "named": 1, "link": 2, "run": 3}
    out: list[tuple[int, int, str]] = []
    for span in sorted(found, key=lambda s: (s[0], rank[s[2]])):
        while out and span[0] < out[-1][1] and rank[span[2]] < rank[out[-1][2]]:
            out.pop()
        if not out or span[0] >= out[-1][1]:
            out.append(span)
    return out


def context_label(candidate: str, before: str, after: str, kind: str) -> float | None:
    """1 for what is clearly a credential, 0 for what is clearly none, None for the rest."""
    if kind == "block" or KEY_FORMATS.match(candidate):
        return 1.0
    name = secret_name(before)
    mixed = re.search("[0-9]", candidate) and re.search("[A-Za-z]", candidate) and not _EXPRESSION.search(candidate)
    if kind != "run" or re.search(r"(?i)\bbearer\s+$", before):
        telling = len(candidate) >= LONG or len(candidate) >= 6 and (kind == "link" or name not in SECRET_NAMES[:4])
        if looks_random(candidate):
            return 1.0 if mixed and telling else None
        return None if kind == "link" or name in PASSWORD_NAMES else 0.0
    if after[:1] == "@" or before[-1:] == "@" or _PLAIN_WORDS.match(candidate) or _NUMBER.match(candidate):
        return 0.0
    link = candidate.startswith("//") or candidate.startswith("www.")
    return 0.0 if link and not any(len(p) >= LONG and re.search("[0-9]", p) for p in re.split("[/.]", candidate)) else None


def describe(candidate: str, before: str, after: str, path: str, dictionary: frozenset[str]) -> list[float]:
    """The forest's inputs for one candidate and the text around it."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in candidate]
    n, counts = len(candidate), Counter(candidate)
    shares = [kinds.count(k) / n for k in "duls"]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n
    entropy = -sum(c / n * np.log2(c / n) for c in counts.values())
    vowels = sum(c in "aeiouAEIOU" for c in candidate) / n
    low = candidate.lower()
    covered = np.zeros(n, bool)
    for size in range(3, 9):
        for at in range(n - size + 1):
            if low[at:at + size] in dictionary:
                covered[at:at + size] = True
    return [float(n), *shares, changes, float(entropy), vowels, float(covered.mean()),
            float(secret_name(before) is not None), float(before.rstrip("\"' ")[-1:] in ("=", ":")),
            float(before[-1:] in ("'", '"') and after[:1] == before[-1:]),
            float(looks_random(candidate)), float(any(w in path.lower() for w in TEST_PATHS))]


def common_words(docs: DataFrame, text: str = "text", size: int = 3_000) -> frozenset[str]:
    """The most frequent words of all texts, for the dictionary coverage."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{3,8}"), F.lit(0))).alias("word"))
    top = words.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return frozenset(r["word"] for r in top.collect())


def candidates(docs: DataFrame, dictionary: frozenset[str], doc_id: str = "doc_id", text: str = "text",
               path: str = "source") -> DataFrame:
    """One row for each candidate: doc_id, text_hash, start, length, value_sha256, inputs, and the label its context gives it."""
    found = "array<struct<start: bigint, length: int, value_sha256: string, label: double, inputs: array<double>>>"

    def scan(texts: list[str]) -> list[pa.Array]:
        out = []
        for whole in texts:
            place, whole = whole.split("\x00", 1)
            rows = []
            for start, end, kind in spans(whole):
                value, before, after = whole[start:end], whole[max(0, start - 40):start], whole[end:end + 40]
                checksum = hashlib.sha256(value.encode("utf-8", "surrogatepass")).hexdigest()
                rows.append({"start": start, "length": end - start, "value_sha256": checksum,
                             "label": context_label(value, before, after, kind), "inputs": describe(value, before, after, place, dictionary)})
            out.append(rows)
        kind = pa.struct([("start", pa.int64()), ("length", pa.int32()), ("value_sha256", pa.string()),
                          ("label", pa.float64()), ("inputs", pa.list_(pa.float64()))])
        return [pa.array(out, pa.list_(kind))]

    blank = lambda c: F.coalesce(F.col(c), F.lit(""))
    joined = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.concat(
        F.translate(blank(path), "\x00", " "), F.lit("\x00"), blank(text)).alias("text"))
    return map_texts(joined, "text", scan, {"found": found}, keep_text=False).select(
        "doc_id", "text_hash", F.inline("found"))


def train(findings: DataFrame, sample_rows: int = 4_000, trees: int = 30, seed: int = 5) -> RandomForestClassificationModel:
    """Fit the forest to at most ``sample_rows`` different labelled findings of each label."""
    distinct = (findings.groupBy("label", F.xxhash64("value_sha256", F.lit(seed)).alias("order"))
                .agg(F.min_by("inputs", F.xxhash64("inputs")).alias("inputs")))
    rows = [distinct.where(F.col("label") == v).orderBy("order").limit(sample_rows).select("label", "inputs")
            for v in (0.0, 1.0)]
    data = rows[0].unionByName(rows[1]).withColumn("features", array_to_vector("inputs"))
    fitted = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed).fit(data)
    # A freshly fitted forest drags its training session along; a stored one does not.
    path = f"{checkpoint_dir(findings.sparkSession).rstrip('/')}/slitflow-stages/forest-{uuid.uuid4().hex}"
    fitted.save(path)
    return RandomForestClassificationModel.load(path)


def find_secrets(found: DataFrame, model: RandomForestClassificationModel, threshold: float = 0.5) -> DataFrame:
    """The candidates with ``probability`` of being a credential and ``secret`` (true or false)."""
    scored = model.transform(found.withColumn("features", array_to_vector("inputs")))
    one = vector_to_array(F.col("probability"))
    probability = F.coalesce(F.try_element_at(one, F.lit(2)), F.lit(0.0))  # a forest that knows one label only
    return (scored.withColumn("probability", probability)
            .select(*found.columns, "probability", (F.col("probability") >= threshold).alias("secret")))


def mask_secrets(docs: DataFrame, secrets: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 broadcast_bytes: int = 64_000_000) -> DataFrame:
    """Replace every found credential in the texts by a fixed mark; other texts stay as they are.

    Long credentials are replaced wherever they occur in the text, short ones only where they were found.
    """
    lists = secrets.where("secret").groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")).agg(
        F.sort_array(F.collect_set(F.struct("start", "length")), asc=False).alias("_places"))
    small = F.broadcast(lists) if secrets.where("secret").count() * 64 <= broadcast_bytes else lists
    placed = F.aggregate("_places", F.col(text), lambda t, s: F.overlay(
        t, F.lit(MASK), (s["start"] + 1).cast("int"), s["length"]))
    values = F.transform(F.filter("_places", lambda s: s["length"] >= LONG), lambda s: F.struct(
        s["length"], F.substring(text, (s["start"] + 1).cast("int"), s["length"]).alias("value")))
    masked = F.aggregate(F.sort_array(F.array_distinct(values), asc=False), placed,
                         lambda t, s: F.replace(t, s["value"], F.lit(MASK)))
    return (docs.join(small, F.col(doc_id).eqNullSafe(F.col("_doc")) & (F.xxhash64(text) == F.col("_hash")), "left")
            .withColumn(text, F.when(F.col("_places").isNull(), F.col(text)).otherwise(masked))
            .select(*docs.columns))
