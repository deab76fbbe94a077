"""Personal data: fixed patterns, and further spans found by weak supervision.

E-mail addresses, IP addresses, payment cards and international phone numbers
are found by their patterns alone.  Candidates for more are strings that hold
digits, also in spaced groups, whatever follows a cue word, and names and places
of a gazetteer: labelers (shape, cue words, context, randomness, gazetteer) each
vote yes, no or nothing, expectation-maximisation over all votes estimates how reliable each
labeler is, and a logistic span classifier is trained on the resulting
probabilities.  It decides on every candidate.

Votes and features are small codes, so the statistics are counts of code pairs
over the whole table, and training sees every candidate at any table size.

Defined cases: null and empty texts hold nothing; without candidates only the
patterns apply; candidates that overlap a pattern's span are left out; repeated
rows are reported each.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.llm.tables import corpus_table
from bookwright.llm.words import long_texts

PATTERN_KINDS = ("email", "ip", "card", "phone")
#: The classifier adds these, and cards and phone numbers that run into other digits.
KINDS = PATTERN_KINDS + ("secret", "number", "name", "place")

Span = tuple[str, int, int]

EMAIL_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind only spares the search the rest of a digit run that failed as a whole.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Words that announce an identifier, in the languages of the corpus.
CUES = frozenset(
    "account api apikey auth bearer call credential fax iban id key konto login mobile number numero nummer "
    "pass passport passwd password passwort phone pin private secret ssn steuernummer tel telefon telefono "
    "telephone token".split())

#: Those of them that announce a phone number.
PHONE_CUES = frozenset("call fax mobile phone tel telefon telefono telephone".split())
#: Words that announce a person or an address.
PERSON_CUES = frozenset(
    "address adresse attn calle contact dear dirección frau herr liebe lieber live lives madame monsieur mr mrs ms name "
    "née nom nombre patient rue señor señora signed straße street wohnhaft".split())

#: Frequent given names, in the languages of the corpus.
GIVEN_NAMES = frozenset(
    "Adam Alejandro Alexander Alice Amy Ana Andrea Andreas Andrew Angela Anna Anne Antoine Antonio Barbara Ben Benjamin "
    "Bernd Brian Camille Carlos Carmen Caroline Catherine Charles Charlotte Chloé Christian Christine Christopher Claire "
    "Claudia Cristina Daniel David Diego Dieter Elena Elisabeth Elizabeth Emily Emma Eric Eva Fernando Florian Francisco "
    "François Frank Françoise Friedrich Gabriel George Hans Heike Heinrich Helen Helga Henri Isabel Isabelle Jacques James "
    "Jan Jane Javier Jean Jennifer Jessica Joachim Johannes John Jonas Jorge José Joseph Juan Julia Julie Julien Jürgen Karin "
    "Karl Katharina Kevin Klaus Laura Laurent Léa Linda Lisa Louis Lucas Lucía Luis Lukas Manuel Marco Margaret María Maria "
    "Marie Mark Markus Marta Martin Mary Matthew Matthias Maximilian Michael Michel Miguel Monika Monique Nathalie Nicolas "
    "Nicole Olivia Pablo Patricia Patrick Paul Paula Pedro Peter Petra Philippe Pierre Rachel Rafael Ralf Raúl Rebecca Richard "
    "Robert Rosa Ruth Sabine Samuel Sandra Sara Sarah Sébastien Sergio Simon Sofía Sophie Stefan Stephen Steven Susan Susanne "
    "Sylvie Teresa Thomas Thierry Ursula Uwe Valérie Véronique Víctor William Wolfgang Yves".split())
#: Large towns of the same regions.
PLACES = frozenset(
    "Aachen Alicante Amsterdam Atlanta Augsburg Austin Barcelona Basel Berlin Bern Bielefeld Bilbao Birmingham Bochum Bonn "
    "Bordeaux Boston Bremen Bristol Bruxelles Chicago Córdoba Dallas Denver Detroit Dijon Dortmund Dresden Dublin Duisburg "
    "Düsseldorf Edinburgh Essen Frankfurt Freiburg Genève Glasgow Granada Graz Grenoble Hamburg Hannover Houston Karlsruhe "
    "Kiel Köln Lausanne Leeds Leipzig Lille Linz Liverpool London Lyon Madrid Mainz Manchester Mannheim Marseille Miami "
    "Montpellier München Münster Murcia Málaga Nantes Nice Nürnberg Oxford Palma Paris Philadelphia Phoenix Portland Rennes "
    "Rostock Salzburg Seattle Sevilla Sheffield Strasbourg Stuttgart Toulouse Valencia Valladolid Wien Wiesbaden Zaragoza "
    "Zürich".split())

#: How issued access keys start.
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-")

CANDIDATE = re.compile(
    r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-][0-9]{2,4}){1,3}(?![0-9])"
    r"|(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{8,}")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
DIGIT_GROUPS = re.compile(r"(?<![A-Za-z0-9+])\(?[0-9]{2,}\)?(?:[ ./-][0-9]{2,})+(?![A-Za-z0-9])")
CUE = re.compile(r"[A-Za-z]+")
AFTER_CUE = re.compile(
    r"[\"']?(?:[ \t]*[:=#][ \t]*|[ \t]+(?:(?:is|ist|est|es)\b[ \t]*:?[ \t]*)?)[\"']?"
    r"(?P<value>\(?[0-9]{2,}\)?(?:[ ./-]?[0-9]{2,})+(?![^\W_])|[^\s\"'<>,;]{3,}[^\s\"'<>,;.:!?)])")
CAPITALISED = re.compile(r"(?<!\w)[A-ZÀ-Þ][a-zß-ÿ]+")
SURNAMES = re.compile(r"(?: [A-ZÀ-Þ]\.)?(?: (?:de|del|la|von|van|der))*(?:[ -][A-ZÀ-Þ][\w'’]+){1,2}")
POSTCODE_BEFORE = re.compile(r"(?<![0-9])[0-9]{4,5} \Z")
WORD_BEFORE = re.compile(r"[^\W\d_]+")
NUMBER_GROUPS = re.compile(r"[0-9]{2,4}(?:-[0-9]{2,4}){2,3}")
DATE = re.compile(r"(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3][0-9]-[01][0-9]-(?:19|20)[0-9]{2}")

NO, YES, ABSTAIN = 0, 1, 2
LABELERS = ("shape", "cue", "context", "randomness", "gazetteer")
FEATURES = ("letters", "long", "very_long", "cue", "assigned", "random", "grouped", "card", "phone", "word",
            "listed", "iban")


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, d in enumerate(reversed(digits)):
        value = int(d) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def is_iban(value: str) -> bool:
    """Whether the check digits of an account number are right."""
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _emails(text: str) -> Iterator[Span]:
    done = 0
    for domain in EMAIL_DOMAIN.finditer(text):
        start = domain.start()
        while start > done and EMAIL_LOCAL.match(text[start - 1]):
            start -= 1
        if start < domain.start():
            yield "email", start, domain.end()
            done = domain.end()


def is_octet(digits: str) -> bool:
    """Whether a number, however many zeros lead it, is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and start."""
    spans = list(_emails(text)) if "@" in text else []
    if not DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(is_octet(p) for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGIT.findall(m[0])) <= 15]
    return spans


def _candidate_spans(text: str) -> Iterator[Span]:
    """Where candidates may be, the surest ways to delimit them first; kind is empty if the value tells it."""
    has_digit = DIGIT.search(text)
    if has_digit:
        yield from (("iban", *m.span()) for m in IBAN.finditer(text) if is_iban(m[0]))
    # Most texts hold no cue and no listed name, which sets tell faster than a look at each word.
    for cue in () if CUES.isdisjoint(CUE.findall(text.lower())) else CUE.finditer(text):
        word = cue[0].lower()
        if word in CUES and (m := AFTER_CUE.match(text, cue.end())) and m["value"].lower().rstrip(":=") not in CUES:
            value = m["value"]
            is_phone = word in PHONE_CUES and 6 <= len(DIGIT.findall(value)) <= 15 and not any(map(str.isalpha, value))
            yield "phone" if is_phone else "", *m.span("value")
    if has_digit:
        yield from (("", *m.span()) for m in CANDIDATE.finditer(text))
        yield from (("", *m.span()) for m in DIGIT_GROUPS.finditer(text) if len(DIGIT.findall(m[0])) >= 7)
    capitalised = set(CAPITALISED.findall(text))
    for m in () if GIVEN_NAMES.isdisjoint(capitalised) and PLACES.isdisjoint(capitalised) else CAPITALISED.finditer(text):
        if m[0] in GIVEN_NAMES and (surnames := SURNAMES.match(text, m.end())):
            yield "name", m.start(), surnames.end()
        elif m[0] in PLACES:
            postcode = POSTCODE_BEFORE.search(text, max(0, m.start() - 7), m.start())
            yield "place", postcode.start() if postcode else m.start(), m.end()


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[Span, int, int]]:
    """Further spans that may be personal, each with its votes and its features as codes."""
    found: list[Span] = []
    done = bytearray(len(text))
    for _, start, end in taken:
        done[start:end] = b"\1" * (end - start)
    for kind, start, end in _candidate_spans(text):
        if not done.count(1, start, end):
            done[start:end] = b"\1" * (end - start)
            found.append((kind, start, end))
    for kind, start, end in sorted(found, key=lambda s: s[1]):
        yield _judged(text, kind, start, end)


def _judged(text: str, kind: str, start: int, end: int) -> tuple[Span, int, int]:
    value = text[start:end]
    digits = sum(map(str.isdigit, value))
    listed, iban = kind in ("name", "place"), kind == "iban"
    secret = not listed and not iban and digits < len(value) and any(map(str.isalpha, value))
    phone = kind == "phone" or value[0] == "+"
    plain = re.sub("[ ._-]", "", value)
    card = not secret and not phone and 16 <= digits <= 19 and plain.isdecimal() and passes_luhn(plain)
    word = secret and value.isalpha()
    switches = len(re.findall(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])", value))
    before = text[max(0, start - 40):start]
    cues = PERSON_CUES if listed else CUES
    cue = value.startswith(KEY_PREFIXES) or any(w.lower() in cues for w in WORD_BEFORE.findall(before)[-3:])
    assigned = before.rstrip(" \"'")[-1:] in ("=", ":")
    grouped = bool(NUMBER_GROUPS.fullmatch(value)) and not DATE.fullmatch(value)
    random = switches >= 4 or value.upper() == value and len(value) >= 16
    if listed:
        shaped = " " in value
    else:
        shaped = len(value) >= 16 and not word if secret else phone or card or iban or grouped
    if not kind or iban:
        kind = "secret" if secret else "phone" if phone else "card" if card else "number"
    votes = (YES if shaped else NO,
             YES if cue else ABSTAIN,
             YES if assigned else NO if text[end:end + 1] in ("%", "/") else ABSTAIN,
             (YES if random else NO if digits or word else ABSTAIN) if secret
             else YES if phone or card or iban else NO if digits >= 16 else ABSTAIN,  # wrong check digits
             YES if listed else NO if word else ABSTAIN)
    features = (secret, len(value) >= 16, len(value) >= 32, cue, assigned, random and not listed,
                grouped, card, phone, word, listed, iban)
    return ((kind, start, end),
            sum(v * 3 ** i for i, v in enumerate(votes)), sum(int(f) << i for i, f in enumerate(features)))


def code_counts(docs: DataFrame) -> list[tuple[int, int, int]]:
    """How often each pair of votes and features occurs: at most 3**5 * 2**12 rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(v, f) for text in long_texts(batch.column("text"))
                     for _, v, f in candidates(text, pattern_spans(text))]
            yield pa.RecordBatch.from_pydict({"votes": pa.array([v for v, _ in found], pa.int32()),
                                              "features": pa.array([f for _, f in found], pa.int32())})

    rows = (docs.select(F.col("text").cast("string")).mapInArrow(count, "votes int, features int")
            .groupBy("votes", "features").count().collect())
    return sorted(tuple(r) for r in rows)


def vote_probabilities(votes: np.ndarray, weights: np.ndarray, steps: int = 50) -> np.ndarray:
    """Probability that each vote combination marks personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth, and as right in four of
    five votes until the table tells more.  The start is the share
    of yes among the votes cast.
    """
    cast = votes != ABSTAIN
    belief = ((votes == YES).sum(axis=1) + 0.5) / (cast.sum(axis=1) + 1)
    for _ in range(steps):
        logs = []
        for truth, prior in ((belief, (1, 4)), (1 - belief, (4, 1))):
            weight = truth * weights
            log = np.log((weight.sum() + 1) / (weights.sum() + 2)) * np.ones(len(votes))
            for labeler in range(votes.shape[1]):
                share = np.array([weight[votes[:, labeler] == v].sum() + prior[v] for v in (NO, YES)])
                spoke = cast[:, labeler]
                log[spoke] += np.log(share / share.sum())[votes[spoke, labeler]]
            logs.append(log)
        belief = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return belief


def accepted_features(counts: list[tuple[int, int, int]], steps: int = 500) -> frozenset[int]:
    """Train the span classifier; returns the feature codes that it takes for personal data."""
    if not counts:
        return frozenset()
    codes, features, weights = np.array(counts, np.int64).T
    votes = codes[:, None] // 3 ** np.arange(len(LABELERS)) % 3
    target = vote_probabilities(votes, weights.astype(float))
    x = np.c_[np.ones(len(features)), features[:, None] >> np.arange(len(FEATURES)) & 1].astype(float)
    # Steps by an upper bound of the curvature always converge, also for features of a few candidates.
    ridge = 0.01
    step = np.linalg.inv(x.T @ (weights[:, None] * x) / 4 + ridge * np.eye(x.shape[1]))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        w += step @ (x.T @ (weights * (target - p)) - ridge * w)
    return frozenset(features[x @ w > 0].tolist())


def span_finder(docs: DataFrame) -> Callable[[str], tuple[list[Span], list[Span]]]:
    """A function from a text to the spans of the patterns and to those the classifier adds.

    It is trained on all texts of ``docs``.
    """
    accepted = accepted_features(code_counts(docs))

    def find(text: str) -> tuple[list[Span], list[Span]]:
        spans = pattern_spans(text)
        return spans, [span for span, _, features in candidates(text, spans) if features in accepted]

    return find


def listed(spans: list[Span]) -> str:
    ordered = sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts of each pattern, a digest of the pattern spans, and all spans.

    A span is written kind:start:end in code points, the end exclusive.
    """
    find = span_finder(docs)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find(text) for text in long_texts(batch.column("text"))]
            columns = {f"n_{k}": pa.array([sum(s[0] == k for s in fixed) for fixed, _ in found], pa.int64())
                       for k in PATTERN_KINDS}
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), **columns,
                "base_sha256": pa.array([hashlib.sha256(listed(s).encode()).hexdigest() for s, _ in found], pa.string()),
                "spans": pa.array([listed(fixed + more) for fixed, more in found], pa.string())})

    counts = ", ".join(f"n_{k} long" for k in PATTERN_KINDS)
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(report, f"doc_id long, {counts}, base_sha256 string, spans string"))


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(corpus_table(spark, base_dir, "documents"))


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in square brackets."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def without_personal_data(docs: DataFrame) -> DataFrame:
    """All documents with their personal data masked; n_chars, if there, follows the new text."""
    find = span_finder(docs)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else masked(t, sum(find(t), [])) for t in batch.column("text").to_pylist()]
            columns = dict(zip(batch.schema.names, batch.columns)) | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_pydict(columns)

    out = docs.withColumn("text", F.col("text").cast("string"))
    out = out.mapInArrow(mask, out.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))
    return out
