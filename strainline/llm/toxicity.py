"""Toxicity by a weighted finite-state grammar over clauses.

Five small transducers read the words of a clause side by side.  Two of them
emit weight: for an insult, and for a threat once its target is named, after it
or, by a pronoun that can be an object there, before it.  Three
change what is emitted: a named target raises it, a negation lowers it for the
next few words, and reported speech lowers it for the rest of the clause.  They
are composed into one machine with a single table of states, and a text's
weight is the sum over its clauses.

The words that are always known cover common cases in four languages.  More
insults, each with a weight, are learned from labelled texts: whole words, and
beginnings that stand for all inflected and compound words made from them.  So
is the curve that turns a text's weight and length into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.llm.additive_model import labelled_sample
from strainline.llm.texts import ALNUM, Block, blocks
from strainline.workspace import discard, staged

KINDS = OTHER, INSULT, THREAT, TARGET, OBJECT, NEGATION, REPORT = range(7)

WORDS = {
    INSULT: """idiot idiots moron morons stupid imbecile fool loser losers scum trash garbage clown worthless pathetic
        disgusting vermin filth pig coward dumb idioten dummkopf abschaum trottel widerlich imbécile crétin ordure
        dégoûtant idiota estúpido basura imbécil asqueroso""",
    THREAT: "kill hurt beat stab shoot destroy strangle umbringen töten verprügeln tuer frapper matar golpear",
    TARGET: "you your yours he she they them toi ustedes usted",
    # Targets before the verb too; the others there are those who act, as in "you beat the record".
    OBJECT: "dich dir euch te vous",
    NEGATION: "not never no isn aren don nicht kein keine nie pas jamais nunca jamás",
    REPORT: "said says called calls wrote writes claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió",
}
KNOWN_WEIGHT = 3.0
THREAT_WEIGHT = 3.0
TARGET_FACTOR, NEGATION_FACTOR, REPORT_FACTOR = 1.5, 0.4, 0.6
NEGATION_REACH = 3

CLAUSE_ENDS = np.zeros(256, bool)
CLAUSE_ENDS[list(b".!?;:\n")] = True

#: A word or beginning counts as an insult from this log-odds on, if that lies this many standard errors above 0.
MIN_LOG_ODDS, MIN_ERRORS = 2.5, 3.0
#: Letters in the beginnings of words that are learned.
BEGINNINGS = range(5, 9)
ANY_ENDING = "*"
_WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Transducer:
    """Steps {(state, word class): (next state, output)}; state 0 comes first.

    A class without a step of its own takes that of OTHER; without either the
    state stays and the output is ``rest``.
    """

    steps: dict = field(default_factory=dict)
    rest: float = 0.0

    def step(self, state: int, kind: int) -> tuple[int, float]:
        return self.steps.get((state, kind)) or self.steps.get((state, OTHER)) or (state, self.rest)


INSULTS = Transducer({(0, INSULT): (0, 1.0)})
THREATS = Transducer(
    {(0, THREAT): (1, 0.0), (1, TARGET): (0, THREAT_WEIGHT), (1, OBJECT): (0, THREAT_WEIGHT)}
    | {(0, OBJECT): (2, 0.0), (2, THREAT): (0, THREAT_WEIGHT)}
)
TARGETS = Transducer({(0, TARGET): (1, 1.0), (0, OBJECT): (1, 1.0), (1, OTHER): (1, TARGET_FACTOR)}, rest=1.0)
NEGATIONS = Transducer(
    {(n, NEGATION): (NEGATION_REACH, 1.0) for n in range(NEGATION_REACH + 1)}
    | {(n, OTHER): (n - 1, NEGATION_FACTOR) for n in range(1, NEGATION_REACH + 1)},
    rest=1.0,
)
REPORTS = Transducer({(0, REPORT): (1, 1.0), (1, OTHER): (1, REPORT_FACTOR)}, rest=1.0)


def compose() -> list[list[tuple[int, float, float]]]:
    """The machine of all five: by state and word class, the next state and two outputs.

    The first output multiplies the word's own weight; the second is added.
    """
    parts = (INSULTS, THREATS, TARGETS, NEGATIONS, REPORTS)
    sizes = [1 + max((state for state, _ in part.steps), default=0) for part in parts]
    states = list(product(*map(range, sizes)))
    number = {state: k for k, state in enumerate(states)}
    table = []
    for state in states:
        row = []
        for kind in KINDS:
            after, (insult, threat, *factors) = zip(*(part.step(s, kind) for part, s in zip(parts, state)))
            factor = float(np.prod(factors))
            row.append((number[after], insult * factor, threat * factor))
        table.append(row)
    return table


MACHINE = compose()


def clause_weight(kinds: list[int], weights: list[float]) -> float:
    """The weight of one clause, given the class and weight of each of its words."""
    state, total = 0, 0.0
    for kind, weight in zip(kinds, weights):
        state, factor, added = MACHINE[state][kind]
        total += factor * weight + added
    return total


class Lexicon:
    """Word classes and weights; a learned entry such as ``idiot*`` stands for all words that begin so.

    A word takes its own entry, or else that of its longest known beginning.
    """

    def __init__(self, learned: dict[str, float]):
        entries = {word: (INSULT, weight) for word, weight in learned.items()}
        entries |= {word: (kind, KNOWN_WEIGHT) for kind, words in WORDS.items() for word in words.split()}
        block = next(blocks(pa.array([" ".join(entries)])))
        starts, ends = block.spans(ALNUM[block.data])
        hashes, (kinds, weights) = block.hashes(starts, ends), map(np.array, zip(*entries.values()))
        #: Bytes of a word that each table compares, 0 for all, with the table's hashes, classes and weights.
        self.tables = []
        reach = np.where([word.endswith(ANY_ENDING) for word in entries], ends - starts, 0)
        for size in [0, *sorted(set(reach[reach > 0].tolist()), reverse=True)]:
            chosen = np.flatnonzero(reach == size)
            chosen = chosen[np.argsort(hashes[chosen])]
            self.tables.append((size, hashes[chosen], kinds[chosen], weights[chosen]))

    def look_up(self, block: Block, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class and weight of the word in each span."""
        found, values = np.full(len(starts), OTHER), np.zeros(len(starts))
        for size, hashes, kinds, weights in self.tables:
            left = np.flatnonzero((found == OTHER) & (ends - starts >= size))
            words = block.hashes(starts[left], starts[left] + size if size else ends[left])
            at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
            known = hashes[at] == words
            found[left[known]], values[left[known]] = kinds[at[known]], weights[at[known]]
        return found, values

    def clauses(self, block: Block) -> list[tuple[int, int, int, float]]:
        """Clauses with an insult or a threat: (text, first byte, end, weight)."""
        starts, ends = block.spans(ALNUM[block.data])
        if not len(starts):
            return []
        kinds, weights = self.look_up(block, starts, ends)
        breaks = np.append(0, np.cumsum(CLAUSE_ENDS[block.data]))[starts]
        texts = block.text_of(starts)
        first = np.flatnonzero(np.append(True, (np.diff(breaks) != 0) | (np.diff(texts) != 0)))
        last = np.append(first[1:], len(starts))
        marked = np.flatnonzero((kinds == INSULT) | (kinds == THREAT))
        found = []
        for clause in np.unique(np.searchsorted(first, marked, "right") - 1):
            a, b = first[clause], last[clause]
            weight = clause_weight(kinds[a:b].tolist(), weights[a:b].tolist())
            if weight:
                found.append((int(texts[a]), int(starts[a]), int(ends[b - 1]), weight))
        return found


def toxic_clauses(text: Column, lexicon: Lexicon) -> Column:
    """The matched clauses of each text, lower-cased, with their weights; none for null or clean texts."""

    def match(column: pa.Array) -> pa.Array:
        found = []
        for block in blocks(pc.utf8_lower(column)):
            rows = [[] for _ in range(block.count)]
            for row, start, end, weight in lexicon.clauses(block):
                rows[row].append({"clause": block.data[start:end].tobytes().decode(), "weight": weight})
            found.extend(rows)
        return pa.array(found, pa.list_(pa.struct([("clause", pa.string()), ("weight", pa.float64())])))

    return F.arrow_udf(match, "array<struct<clause string, weight double>>")(text)


def total_weight(clauses: Column) -> Column:
    return F.aggregate(clauses, F.lit(0.0), lambda total, clause: total + clause["weight"])


def learned_insults(sample: DataFrame) -> dict[str, float]:
    """Words and beginnings that set toxic texts apart, with their log-odds, from rows (text, label).

    They must occur in two toxic texts that are unlike.  Copies of a text count
    once, so that the words of one much-copied toxic text do not pass for
    insults: texts are told apart by the smallest hash among their words, which
    near copies share.  A word repeated within a text counts once too.
    """
    words = F.array_remove(F.array_distinct(F.split(F.lower("text"), _WORD_BREAK)), "")
    alike = F.array_min(F.transform("words", lambda w: F.xxhash64(w)))
    texts = sample.select("label", words.alias("words")).select("label", "words", alike.alias("alike"))
    toxic_text = F.when(F.col("label") == 1, F.col("alike"))
    counts = staged(
        texts.select("label", "alike", F.explode("words").alias("word"))
        .distinct()
        .groupBy("word")
        .agg(
            F.count_if(F.col("label") == 1).alias("toxic"),
            F.count_if(F.col("label") == 0).alias("clean"),
            F.min(toxic_text).alias("first"),
            F.max(toxic_text).alias("last"),
        ),
        "words",
    )
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    share = lambda label: (F.col(label) + 0.5) / ((total[label] or 0) + 1.0)
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    beginnings = [
        F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit(ANY_ENDING))) for n in BEGINNINGS
    ]
    rows = (
        counts.withColumn("word", F.explode(F.array_compact(F.array("word", *beginnings))))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.min("first").alias("first"), F.max("last").alias("last"))
        .filter("first < last")
        .select("word", F.log(share("toxic") / share("clean")).alias("weight"), error.alias("error"))
        .filter((F.col("weight") >= MIN_LOG_ODDS) & (F.col("weight") >= MIN_ERRORS * F.col("error")))
    )
    learned = {row["word"]: row["weight"] for row in rows.collect()}
    discard(counts)
    return learned


def evidence(text: Column, clauses: Column) -> list[Column]:
    """What a text's probability depends on: the weight of its clauses, and its length."""
    return [F.log1p(total_weight(clauses)), F.log1p(F.coalesce(F.length(text), F.lit(0)) / 1000)]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    base: float
    slopes: list[float]

    def score(self, text: Column, clauses: Column) -> Column:
        """The probability that a text with these clauses is toxic."""
        log_odds = F.lit(self.base)
        for slope, value in zip(self.slopes, evidence(text, clauses)):
            log_odds += F.lit(slope) * value
        return 1 / (1 + F.exp(-log_odds))


def fit(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn insults and the probability curve from the texts whose keys are in ``labels``.

    At most ``additive_model.MAX_LABELLED`` labelled keys are used, chosen by
    their hash.  Null keys and labels are left out; without labelled texts the
    known words alone decide.
    """
    chosen = labelled_sample(labels, label, key)
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    lexicon = Lexicon(learned_insults(sample))
    weighed = sample.withColumn("clauses", toxic_clauses(F.col("text"), lexicon))
    rows = weighed.select(*evidence(F.col("text"), F.col("clauses")), "label").toPandas().to_numpy(float)
    return ToxicityModel(lexicon, *curve(rows[:, :-1], rows[:, -1]))


def curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, list[float]]:
    """Base and slopes of a logistic curve through the labels, drawn towards -3 and (3, 0) when there are few."""
    prior = np.array([-3.0, 3.0, 0.0])
    found, design = prior.copy(), np.column_stack([np.ones(len(values)), values])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ found))
        slope = design.T @ (labels - p) - (found - prior)
        bend = design.T @ (design * (p * (1 - p))[:, None]) + np.eye(len(prior))
        found += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(found[0]), found[1:].tolist()
