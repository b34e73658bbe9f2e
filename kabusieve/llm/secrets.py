"""Secrets in texts, with a random forest that removes false positives.

Any long run of key characters with a digit is a candidate, and so are private-key
blocks, tokens of three dotted parts, passwords in addresses, and every value assigned to
the name of a secret, whatever its length and characters.  Numbers, paths, identifiers,
checksums and code look alike, so a forest judges each candidate by its length, its
character transitions, how far frequent words of the texts cover it, the path it may
be part of and the words beside it.
"""

import json
import math
import random
import string
from itertools import product

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kabusieve.llm.storage import free_name, materialize

#: Names that secrets are assigned to.
NAMED = (r"(?i:token(?!i[sz])|secret(?!ar)|password|passwd|passphrase|pwd|credential|bearer|api.?key|access.?key|"
         r"private.?key|auth(?!or(?!i[sz])|ent))")
#: What may stand between such a name and its value: a closing quote, a type, the sign, an opening quote, a header's scheme.
SIGN = r"[\"'`]?+\]?+\s*+(?::[^\n:=,;\"'`]{0,40}+(?<=\s)(?==))?+[:=]{1,2}+>?+"
SCHEME = r"(?i:(?:bearer|basic)[ \t]++)?+"
#: What ends right before a value that is assigned to such a name.
ASSIGNED = NAMED + r"[\w+/-]*+" + SIGN + r"\s*+[\"'`]*+" + SCHEME + "$"
#: The sign is looked for first, as most words have none and needn't be searched for names.
LEAD = (r"(?<![\w+/-])(?=[\w+/-]++(?i:[ .]key\w*+)?+[\"'`]?+\]?+\s*+[:=])(?:[\w+/-]*+=)?(?=[\w+/-]*?" + NAMED + r")[\w+/-]*+(?i:[ .]key\w*+)?+" + SIGN
        + r"(?:\s*+(?=[\"'`])|[ \t]*+)([\"'`]?+)(?:\2\2)?+" + SCHEME)
#: A value in quotes ends with them or with the line.  Any other ends at a blank, or at marks before a blank or a further name.
VALUE = (r"(?:(?:(?!\2)(?:\\.|[^\n]))++|(?![\"'`])(?:[^\s.,;&)\]}>\"'`]++|"
         r"[.,;&)\]}>\"'`]++(?!\s|$|(?<!\.)[\w.-]++[\"'`]?+[:=]))++)")
RUN = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+(?:={1,2}+(?![A-Za-z0-9_+/=-]))?+"
KEY_BLOCK = r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:[^-]++|-(?!----))*+(?:-----END [A-Z ]{0,60}-----)?+"
URL_PASSWORD = r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@]++(?=@)"
DOTTED = r"(?<![\w.+/-])[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+(?![\w.+/-])"
#: The first group holds what belongs to the match but not to the candidate.
CANDIDATE = f"({LEAD}){VALUE}|{KEY_BLOCK}|{URL_PASSWORD}|{DOTTED}|{RUN}"
#: What stands before digests and identifiers, which look like keys.
DIGEST = (r"(?i)(?:commit|revision|checksum|digest|fingerprint|integrity|hash|sha-?\d*|md5|etag|uuid|guid|\bid|\brev|base64)"
          r"[\"'`)]?(?:\s*[:=,-]\s*|\s+(?:is|of)?\s*)[\"'`(]?$")
#: A short name of the issuer, and then the key.
PREFIXED = r"^[A-Za-z]{2,6}[_-](?:[a-z]{2,8}[_-])?[A-Za-z0-9]{16,}$"
#: Values that only stand for something else: constants, types, calls, members and templates.
STAND_IN = (r"^(?:(?i:none|null|nil|undefined|true|false|str|string|text|bytes|int|integer|number|bool|boolean|any|object|"
            r"optional|required)$|[A-Za-z_][\w.]*[(\[]|(?:self|this|os|process|config|settings|request|args)\.|[$%]?[{(<]|\*+$)")
#: Words that names in code are made of.
CODE_WORDS = ("account address build class client code color config content count create data date default delete device "
              "document error event example feature field file first group handler image index input item label last link list "
              "local main manager message method model module name network number object option order output page param "
              "parent path process product project property query record release request resource response result sample "
              "server service session size source start state status string style system table target test text time title type "
              "update user value version view window").split()
REPLACEMENT = "<secret>"


def _examples() -> list[dict]:
    """Invented candidates of every kind, so that the forest also knows those that a corpus has few of."""
    row = lambda secret, before, value, after: {"candidate": value, "before": before, "after": after, "is_secret": secret}
    names = ("password", "DB_PASSWORD", "secret", "api_key", "auth_token")
    strong = ("winter19", "k2.zz81", "xy7.q4", "dragon2024", "river-blue-horse", "Blu3+Fox!7", "plain-river-stone", "seven tall green hats", "qwertz", "73519046", "zK4", "p@ss;w,rd",
              "9f3c61d07be24a5890cd", "Qm7xTz2LpV9sKd4RwY8nHb3J", "4be1c09a7f2d63e85b90a1c7d4f6e2380b5c9d1e")
    quoted = [row(1, f"{n}{sign}{q}", v, f"{q}\n") for n, sign, q, v in product(names, (" = ", ": ", "="), "\"'", strong)]
    bare = [row(1, f"{n}{sign}", v, end) for n, (sign, end), v in product(
        names, (("=", "\n"), ("=", " next"), (": ", "\n")), strong) if " " not in v and not v.isdigit()]
    code = ("None", "null", "str", "true", "getpass(", "os.environ[\"KEY", "self.value", "${KEY}", "<your key>", "{{ key }}", "****")
    empty = [row(0, f"{n}{sign}", v, end) for n, sign, v, end in product(names, (" = ", ": ", "="), code, ("\n", ", x"))]
    bare += [row(1, f"Authorization: {n} ", v, end) for n, v, end in product(("Bearer", "Basic"), strong[-6:] + ("ab3.x9f", "k2.zz81", "t0ken.4"), ("\n", "\"\n"))]
    prose = [row(0, f"the {n}: ", v, after) for n, v, after in product(
        names, ("practice", "It", "never", "a", "keep", "patience"), (" is what they say", " all the time", " and then"))]
    counts = [row(0, f"{n}{sign}", v, end) for n, sign, v, end in product(names, (" = ", ": ", "="), ("512", "4096", "3"), ("\n", ", x"))]
    others = [row(0, before, v, after) for (before, after), v in product(
        (("https://example.com/", "/x"), ("see /", " for"), ("user@", " ")), strong[-3:])]
    others += [row(0, before, v, " and") for before, v in product(
        ("number ", "id: ", "of "), ("4929175038264410", "20240131235959000", "user_data_table_index_2", "test-file-name-list-001"))]
    return quoted + bare + empty + prose + counts + others + _nameless_examples(row)


def _nameless_examples(row) -> list[dict]:
    """Invented keys without a name beside them, and digests, identifiers and names that look like them."""
    rng = random.Random(5)
    drawn = lambda letters, size: "".join(rng.choices(letters, k=size))
    mixed, low, digits = string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, "0123456789abcdef"
    around = (("", "\n"), ("use ", " for"), ("\n", "\n"), ("with ", ", then"), ("`", "`"), ("(", ")"))
    found = []
    for n in range(5):
        keys = [drawn(mixed, 20 + n), drawn(mixed, 40), drawn(low, 24 + n), drawn(digits, 32), drawn(digits, 40), drawn(digits, 64), drawn(digits, 24 + n),
                f"{drawn(string.ascii_lowercase, 2 + n % 3)}_{drawn(mixed, 24 + n)}",
                f"{drawn(string.ascii_lowercase, 2)}_{('live', 'test', 'prod')[n % 3]}_{drawn(mixed, 24)}",
                f"{drawn(string.ascii_uppercase, 4)}{drawn(string.ascii_uppercase + string.digits, 16)}",
                f"eyJ{drawn(mixed, 17 + n)}.eyJ{drawn(mixed, 30 + n)}.{drawn(mixed + '_-', 43)}",
                f"-----BEGIN PRIVATE KEY-----\n{drawn(mixed, 64)}\n{drawn(mixed, 64)}\n-----END PRIVATE KEY-----"]
        found += [row(1, before, key, after) for key in keys for before, after in around]
        found += [row(1, f"{scheme}://{user}:", key, "@db.example.com/main") for scheme, user, key in product(
            ("postgres", "https", "redis"), ("", "admin"), (drawn(mixed, 6 + n), f"fox{n}", drawn(string.ascii_lowercase, 8)))]
        digests = [drawn(digits, size) for size in (32, 40, 64)] + ["-".join(drawn(digits, k) for k in (8, 4, 4, 4, 12))]
        named = ("commit ", "sha256:", "checksum: ", "md5 ", "etag: \"", "revision ", "id=", "hash of ", "fingerprint ")
        found += [row(0, before, d, after) for d, before, after in product(digests, named, ("\n", " and"))]
        words = ["".join(w.title() for w in ("get", "user", "by", "name")) + f"From{n}Tables", f"report-of-the-year-20{n + 10}",
                 f"table_of_all_rows_{n}", "-".join(drawn(digits, k) for k in (8, 4, 4, 4, 12)), f"20{n + 10}-01-02T03-04-05Z",
                 "documents.examples.organisation", f"chapter{n}/section{n}/figure{n}"]
        found += [row(0, before, w, after) for w in words for before, after in around]
    return found


def frequent_words(docs: DataFrame, text_col: str = "text", most: int = 500, least: int = 5) -> str:
    """A pattern of known words: the ``most`` most frequent ones, and those that names in code are made of.

    Only words of four letters A-Z or more that occur at least ``least`` times count.
    """
    words = docs.select(F.explode(F.split(F.lower(text_col), "[^a-z]+")).alias("word")).where("length(word) >= 4")
    top = words.groupBy("word").count().where(F.col("count") >= least).orderBy(
        F.desc("count"), "word").limit(most)
    return "(?i)" + "|".join(sorted({r.word for r in top.collect()} | set(CODE_WORDS), key=lambda w: (-len(w), w)))


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every candidate in ``docs``: (``doc_id``, ``place``, ``candidate``, ``before``, ``after``).

    ``place`` counts a text's candidates from 0; ``before`` and ``after`` are up to
    40 characters beside it.  Null and empty texts have none.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), _split(F.col(text_col)).alias("parts")).where("parts is not null")
    return rows.select("doc_id", F.inline(_candidates(F.col("parts"))))


def _split(text: Column) -> Column:
    """The candidates ``found`` in a text and the strings ``between`` them; null if there are none."""
    matches = lambda group: F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(group))
    return F.when(text.rlike(CANDIDATE), F.struct(
        F.zip_with(matches(0), matches(1), lambda match, lead: F.substr(match, F.length(lead) + 1)).alias("found"),
        F.zip_with(F.split(text, CANDIDATE, -1), matches(1), lambda gap, lead: F.concat(
            gap, F.coalesce(lead, F.lit("")))).alias("between")))


def _candidates(parts: Column) -> Column:
    between = parts["between"]
    return F.transform(parts["found"], lambda c, i: F.struct(
        i.alias("place"), c.alias("candidate"), F.right(between[i], F.lit(40)).alias("before"),
        F.left(between[i + 1], F.lit(40)).alias("after")))


def _share(text: Column, pattern: str) -> Column:
    """Share of the characters of ``text`` in matches of ``pattern``."""
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.length(text)


def features(found: Column, words: str) -> Column:
    """Numbers that describe a candidate, given as a struct with the strings beside it; ``words`` is a pattern of known ones.

    They are rounded, so that few different values are to be compared however many candidates there are.
    """
    text, before, after = found["candidate"], found["before"], found["after"]
    flag = lambda condition: condition.cast("double")
    numbers = F.array(
        F.log2(F.length(text)),
        F.length(F.regexp_replace(text, "[a-z]+|[A-Z]+|[0-9]+", "#")) / F.length(text),  # changes between kinds
        _share(text, "[0-9]"),
        _share(text, "[A-Z]"),
        _share(text, "[0-9a-fA-F]"),
        F.size(F.array_distinct(F.split(text, ""))) / F.length(text),
        _share(text, words),
        _share(text, "/"),
        flag(before.rlike(r"[/\\@.:?&][^\s]*$")),  # inside a path or an address
        flag(before.rlike(r"[:=]\s*[\"'`]?$")),
        flag(before.rlike(NAMED + r"[^\n]{0,12}$")),
        flag(after.rlike("^[\"'`]")),
        flag(before.rlike("=$")),
        flag(after.rlike(r"^[ \t,;]*(?:\n|$)")),  # last of its line
        flag(text.rlike(STAND_IN)),
        flag(before.rlike(ASSIGNED)),
        flag(before.rlike(DIGEST)),
        flag(text.rlike("[a-z]") & text.rlike("[A-Z]") & text.rlike("[0-9]")),
        flag(text.rlike("^(?=[0-9]*[a-f])[0-9a-f]{24,}$")),
        flag(text.rlike(PREFIXED)),
        flag(text.rlike(r"^eyJ[\w-]+\.|^-----BEGIN ")),
        flag(before.rlike(r"://[^\s:/@]*:$") & after.startswith("@")),
        flag(text.rlike("[-_./]")),
    )
    return F.transform(numbers, lambda number: F.round(number, 2))


def label_clear_cases(candidates: DataFrame, words: str) -> DataFrame:
    """Add ``is_secret`` where a candidate's nature is clear, else null.

    Letters assigned to the name of a secret are one, if they have digits among them or are in
    quotes and not mostly ``words``, and so are private-key blocks, web tokens and passwords in addresses.
    Plain numbers without quotes, parts of paths and addresses, digests, strings mostly made of
    ``words``, and code are not.
    """
    text, before = F.col("candidate"), F.col("before")
    mixed, wordy, code = text.rlike(r"\p{L}"), _share(text, words) >= 0.5, text.rlike(STAND_IN)
    sure = text.rlike(r"^-----BEGIN |^eyJ[\w-]+\.eyJ") | before.rlike(r"://[^\s:/@]*:$") & F.col("after").startswith("@") & ~code
    named = before.rlike(ASSIGNED)
    quoted = before.rlike("[\"'`]" + SCHEME + "$")
    return candidates.withColumn("is_secret", F.when(
        sure | mixed & named & ~code & (quoted & ~wordy | text.rlike("[0-9]")), 1).when(
        wordy & ~named | code | before.rlike(DIGEST) | ~mixed & ~(named & quoted) | before.rlike(r"[/\\@.]$"), 0))


def fit_forest(findings: DataFrame, words: str, trees: int = 12, depth: int = 6):
    """Learn from labelled ``findings`` and return a function from a candidate to its probability of being a secret.

    ``findings`` are candidates with ``is_secret`` (1, 0, or null: not used).  Invented
    examples join them and weigh as much as all of them, half of it for secrets, so that
    frequent kinds don't outvote rare ones.  Every tree learns from all of them, and so
    do the thresholds that it can choose from.  The returned function builds a column
    expression, so candidates can be judged where they are.
    """
    columns = ["candidate", "before", "after", "is_secret"]
    known = materialize(findings.where("is_secret in (0, 1)").select(*columns), "findings")
    examples = _examples()
    kind = "array<struct<candidate:string,before:string,after:string,is_secret:int>>"
    invented = findings.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(examples)), kind)))
    size = known.count()
    weight = max(size / len(examples), 1.0)
    share = sum(e["is_secret"] for e in examples) / len(examples)
    even = F.when(F.col("is_secret") == 1, weight / 2 / share).otherwise(weight / 2 / (1 - share))
    described = known.withColumn("weight", F.lit(1.0)).union(invented.withColumn("weight", even)).select(
        array_to_vector(features(F.struct("candidate", "before", "after"), words)).alias("features"),
        F.col("is_secret").cast("double").alias("label"), "weight")
    bins = max(32, math.isqrt(size + len(examples)) + 1)  # thresholds are looked for in as many rows as its square
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=bins, bootstrap=False, seed=11, weightCol="weight",
                                   featureSubsetStrategy="0.5").fit(described)
    roots = [tree._java_obj.rootNode() for tree in model.trees]

    def probability(found: Column) -> Column:
        votes = F.transform(F.array(features(found, words)), lambda numbers: sum(_vote(r, numbers) for r in roots) / len(roots))
        return votes[0]

    return probability


def _vote(node, numbers: Column) -> Column:
    """A tree's share of secrets in the leaf that a candidate's ``numbers`` lead to."""
    if node.subtreeDepth() == 0:
        stats = list(node.impurityStats().stats())
        return F.lit(stats[1] / sum(stats) if sum(stats) else 0.5)
    split = node.split()
    return F.when(numbers[split.featureIndex()] <= split.threshold(), _vote(node.leftChild(), numbers)).otherwise(
        _vote(node.rightChild(), numbers))


def learn_secrets(docs: DataFrame, candidates: DataFrame, text_col: str = "text"):
    """Fit a forest on the clear cases among the ``candidates`` of ``docs``.

    The most frequent words of all texts are its dictionary.  Returns what ``fit_forest`` returns.
    """
    words = frequent_words(docs, text_col)
    return fit_forest(label_clear_cases(candidates, words), words)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All candidates of ``docs`` with their ``probability`` of being a secret."""
    found = materialize(find_candidates(docs, id_col, text_col), "candidates")
    probability = learn_secrets(docs, found, text_col)
    return found.withColumn("probability", probability(F.struct("candidate", "before", "after")))


def redact_secrets(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with each secret in the text column replaced; all other values stay.

    Every text is searched once to learn from it, and once more to change it where it lies: no row moves.
    """
    texts = docs.select(F.lit(0).alias("doc_id"), F.col(text_col).alias("text"))
    probability = learn_secrets(texts, find_candidates(texts))
    parts = free_name(docs, "parts")
    between = F.col(parts)["between"]
    clean = F.transform(_candidates(F.col(parts)), lambda found: F.concat(between[found["place"]], F.when(
        probability(found) >= threshold, REPLACEMENT).otherwise(found["candidate"])))
    text = F.concat(F.array_join(clean, ""), F.element_at(between, -1))
    return docs.withColumn(parts, _split(F.col(text_col))).withColumn(
        text_col, F.when(F.col(parts).isNull(), F.col(text_col)).otherwise(text)).drop(parts)
