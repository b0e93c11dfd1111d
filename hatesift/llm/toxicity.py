"""Toxicity scores from a weighted grammar over clauses.

A first transducer turns words into a few symbols: insult, threat, target,
negation, reported speech, end of clause. Insults are word stems learned from
labelled documents. A second one reads the symbols of each clause and names the
pattern it finds, such as a reported insult or a threat at someone. Pattern
weights are fitted on the labelled documents and give the document's score.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hatesift.llm.common import broadcast_if_small, stored

INSULT, THREAT, TARGET, NEGATION, REPORT, END = "itynr."
# Small word classes in English, French, German and Spanish; learned stems add to the insults.
WORDS = {
    INSULT: "idiot moron stupid scum loser trash pathetic worthless disgusting crétin connard imbécile "
            "dummkopf abschaum idiota estúpido imbécil",
    THREAT: "kill hurt destroy burn stab shoot tuer frapper töten schlagen matar golpear",
    TARGET: "you your they them he she tu vous toi ils du ihr euch sie tú usted ustedes vosotros",
    NEGATION: "not never no isn't don't pas jamais nicht kein keine nie nunca",
    REPORT: "said says wrote called quoted reported dit écrit sagte schrieb dijo escribió",
}
# At most about this many labelled documents teach the stems and weights.
TRAINING_DOCS = 20_000
STEM_LENGTHS = (4, 5, 6)
MIN_EVIDENCE = 12.0   # log-likelihood ratio for a stem to be more than chance
MIN_PURITY = 0.8      # share of a stem's documents that are toxic
MIN_CONTEXTS = 5      # different next words, so that copies of one text don't count as evidence
REMEMBERED_WORDS = 200_000   # table entries per task before it starts afresh
PARTS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:|]")

MODES = ("asserted", "negated", "reported")
PATTERNS = [(head, mode, aimed) for head in (INSULT, THREAT) for mode in MODES for aimed in (False, True)]


def compose(*machines):
    """Run several transducers side by side: the state is a tuple, outputs are joined."""
    return lambda states, symbol: tuple(m(s, symbol) for m, s in zip(machines, states))


def _scope(mode: str, symbol: str) -> str:
    """Negation and reported speech govern what follows them in the clause."""
    return {NEGATION: "negated", REPORT: "reported"}.get(symbol, mode) if mode != "reported" else mode


def _aim(aimed: bool, symbol: str) -> bool:
    return aimed or symbol == TARGET


def _head(head, symbol: str):
    return symbol if symbol in (INSULT, THREAT) and head != INSULT else head


STEP = compose(_scope, _aim, _head)


def clause_pattern(symbols: str) -> int | None:
    """Index in ``PATTERNS`` of one clause's symbols; None without an insult or threat."""
    states, mode = ("asserted", False, None), "asserted"
    for symbol in symbols:
        before, states = states, STEP(states, symbol)
        if states[2] != before[2]:
            mode = states[0]  # the mode that held where the head stood
    return None if states[2] is None else PATTERNS.index((states[2], mode, states[1]))


class Symbols(dict):
    """Maps a token (text between white space) to its symbols, most often none."""

    def __init__(self, stems: frozenset):
        super().__init__()
        self.stems = stems
        self.known = {word: symbol for symbol, words in WORDS.items() for word in words.split()}

    def __missing__(self, token: str) -> str:
        out = ""
        for part in PARTS.findall(token.lower()):
            if not part[0].isalpha():
                out += END
            elif part + "$" in self.stems or any(part[:n] in self.stems for n in STEM_LENGTHS):
                out += INSULT
            else:
                out += self.known.get(part, "")
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[token] = out
        return out


def pattern_counts(text: str | None, symbols: Symbols, clauses: dict) -> list[float]:
    """log(1 + clauses) for each pattern of the grammar."""
    counts = [0] * len(PATTERNS)
    for clause in "".join(map(symbols.__getitem__, (text or "").split())).split(END):
        if clause:
            if clause not in clauses:
                if len(clauses) >= REMEMBERED_WORDS:
                    clauses.clear()
                clauses[clause] = clause_pattern(clause)
            if clauses[clause] is not None:
                counts[clauses[clause]] += 1
    return [math.log1p(n) for n in counts]


def _features(stems: frozenset):
    """Column function: text -> pattern counts, with the word table kept per task."""
    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        symbols, clauses = Symbols(stems), {}
        for texts in batches:
            yield pd.Series([pattern_counts(text, symbols, clauses) for text in texts], dtype=object)
    return features


def _stem_evidence(batches):
    """Per candidate stem: toxic and clean documents that have it, and a bit set of next words."""
    found = defaultdict(lambda: [0, 0, 0])

    def counted() -> pd.DataFrame:
        rows = pd.DataFrame([(s, *row) for s, row in found.items()], columns=["stem", "toxic", "clean", "contexts"])
        found.clear()
        return rows

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = re.findall(r"[^\W\d_]{3,}", (text or "").lower())
            stems: dict[str, int] = defaultdict(int)
            for word, after in zip(words, [*words[1:], ""]):
                context = 1 << (sum(map(ord, after)) % 61)
                stems[word + "$"] |= context
                for n in STEM_LENGTHS:
                    if len(word) >= n:
                        stems[word[:n]] |= context
            for stem, contexts in stems.items():
                row = found[stem]
                row[0 if toxic else 1] += 1
                row[2] |= contexts if toxic else 0
            if len(found) >= REMEMBERED_WORDS:
                yield counted()
    yield counted()


def learn_stems(labelled: DataFrame) -> frozenset:
    """Word stems and whole words (ending in ``$``) that mark toxic documents.

    The result is as bounded as the labelled sample it is learned from.
    """
    n = labelled.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    share = (n["toxic"] or 0) / max(1, n["n"])
    if not 0 < share < 1:
        return frozenset()
    total = F.col("toxic") + F.col("clean")
    evidence = (F.col("toxic") * F.ln(F.col("toxic") / (total * share))
                + F.when(F.col("clean") > 0, F.col("clean") * F.ln(F.col("clean") / (total * (1 - share)))).otherwise(0))
    rows = (labelled.select("text", "toxic")
            .mapInPandas(_stem_evidence, "stem string, toxic long, clean long, contexts long")
            .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                                 F.bit_or("contexts").alias("contexts"))
            .filter((F.col("toxic") > 0) & (F.bit_count("contexts") >= MIN_CONTEXTS)
                    & (F.col("toxic") >= MIN_PURITY * total) & (evidence >= MIN_EVIDENCE))
            .select("stem", "toxic", "clean").collect())
    kept = {r["stem"]: (r["toxic"], r["clean"]) for r in rows}
    # drop a stem if what it finds beyond some longer stem is not mostly toxic
    blurred = {short for stem, (toxic, clean) in kept.items() for short in (stem[:n] for n in STEM_LENGTHS)
               if short in kept and short != stem and kept[short][1] > clean
               and kept[short][0] - toxic < MIN_PURITY * (kept[short][0] - toxic + kept[short][1] - clean)}
    return frozenset(kept.keys() - blurred)


def training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of about ``TRAINING_DOCS`` labelled documents, chosen by a hash of their id.

    Choosing among the labels first keeps the joined side small whatever the
    size of the corpus, so texts need not be shuffled.
    """
    labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
    n = labels.count()
    if n > TRAINING_DOCS:
        labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (TRAINING_DOCS << 20) // n)
    return stored(docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id").select("text", "toxic"))


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1) to every document row, learned from ``labelled`` (text, toxic).

    Only the text is read for a score. Null and empty texts have no pattern and
    get the score of a text without any. If the labels are all alike or absent,
    every score is their share of toxic documents (0 without labels). Rows with
    a null label teach nothing. All columns of ``docs`` are kept.
    """
    labelled = labelled.filter(F.col("toxic").isNotNull()).select("text", F.col("toxic").cast("int").alias("toxic"))
    stems = learn_stems(labelled)
    features = _features(stems)
    examples = stored(labelled.select("toxic", array_to_vector(features("text")).alias("features"))
                      .groupBy("features", "toxic").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    classes = {r["toxic"]: r["n"] for r in examples.groupBy("toxic").agg(F.sum("weight").alias("n")).collect()}
    if len(classes) < 2:
        return docs.withColumn("score", F.lit(float(max(classes, default=0))))
    model = LogisticRegression(labelCol="toxic", weightCol="weight", regParam=1e-4, maxIter=50).fit(examples)
    return docs.withColumn("score", _probability(features("text"), model.coefficients.toArray().tolist(), model.intercept))


def _probability(values: Column, weights: list[float], intercept: float) -> Column:
    weighted = F.zip_with(values, F.array(*map(F.lit, weights)), lambda x, w: x * w)
    margin = F.aggregate(weighted, F.lit(float(intercept)), lambda total, x: total + x)
    return 1 / (1 + F.exp(-margin))
