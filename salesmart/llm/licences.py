"""Licences named or quoted in documents, recognised by their sentences.

A text's sentences are compared, without case, punctuation and line breaks, with known
licence sentences.  Each licence is a rule: an ordered list of sentence identifiers.  The
identifiers found in a document, in order, are read from the left, and the longest rule that
fits at a place wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.licence_texts import RULES, SENTENCES

PUNCTUATION = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def normalised(text: str) -> str:
    """Lower-case words and numbers with single spaces between and around them."""
    return f" {b' '.join(text.lower().encode().translate(PUNCTUATION).split()).decode()} "


def sentences_in(text: str, known: ahocorasick.Automaton) -> list[str]:
    """Identifiers of the sentences in a normalised text; of overlapping ones the first, then the longest."""
    places = sorted((end + 1 - size, -end, name) for end, (size, name) in known.iter(text))
    found, free = [], 0
    for start, end, name in places:
        if start >= free:  # neighbours share the space between them
            found.append(name)
            free = -end
    return found


def match_rules(found: list[str], rules: list[tuple[str, list[str]]]) -> list[tuple[str, list[str]]]:
    """Licences in order, each with its sentences; a sentence that starts no rule is passed over."""
    matches, at = [], 0
    while at < len(found):
        fitting = [rule for rule in rules if found[at : at + len(rule[1])] == rule[1]]
        if fitting:
            matches.append(max(fitting, key=lambda rule: len(rule[1])))
            at += len(matches[-1][1])
        else:
            at += 1
    return matches


def find_licences(
    docs: DataFrame,
    sentences: dict[str, str] | None = None,
    rules: list[tuple[str, list[str]]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rows (id_col, position from 0, licence, sentence_ids): every licence found, in the text's order.

    Whole texts are searched.  Documents without a licence, null and empty texts give no row;
    repeated rows give theirs each time.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ahocorasick.Automaton()
        for name, sentence in sentences.items():
            # Of equal sentences the first one's identifier counts.
            if (words := normalised(sentence)) not in known:
                known.add_word(words, (len(words), name))
        known.make_automaton()
        starting = defaultdict(list)
        for rule in rules:
            starting[rule[1][0]].append(rule)
        for batch in batches:
            rows, positions, licences, shown = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                found = sentences_in(normalised(text.as_py() or ""), known)
                fitting = [rule for name in dict.fromkeys(found) for rule in starting.get(name, [])]
                for position, (licence, ids) in enumerate(match_rules(found, fitting)):
                    rows.append(row)
                    positions.append(position)
                    licences.append(licence)
                    shown.append(ids)
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(positions, pa.int32())]
            columns += [pa.array(licences, pa.string()), pa.array(shown, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "position", "licence", "sentence_ids"])

    id_type = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(search, f"id {id_type}, position int, licence string, sentence_ids array<string>")
    return found.withColumnRenamed("id", id_col)
