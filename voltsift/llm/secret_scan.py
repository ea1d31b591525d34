"""Finding credentials in texts: one automaton over all rules, then the exact spans."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from voltsift.llm.automata import compile_rules
from voltsift.llm.batches import documents, id_type, map_texts
from voltsift.llm.spans import SPANS, span_digest


@dataclass(frozen=True)
class SecretRule:
    """`mark` is the least that every match contains, for the automaton; `pattern` and `valid` give the exact spans.

    `general` rules find secrets of any service; the others know the keys of one.
    `part` is the group of `pattern` that is the secret, if not all of it.
    """

    name: str
    mark: str
    pattern: str
    valid: Callable[[re.Match], bool] = bool
    ignore_case: bool = False
    general: bool = False
    part: int = 0


NAMES = "(password|passwd|secret|token|api_?key)"
ASSIGN = r"""["']?\x20*[:=]\x20*["']?"""
RULES = [
    SecretRule("assign", NAMES + ASSIGN + "[A-Za-z0-9+/_.=-]{8}",
               f"(?i:{NAMES}){ASSIGN}([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 8, True, True),
    SecretRule("access", "AKIA[A-Z0-9]{12}", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16, general=True),
    SecretRule("hex", "[0-9a-f]{32}", "[0-9a-f]+", lambda m: len(m[0]) >= 32, general=True),
    SecretRule("private_key", "PRIVATE KEY-----", "-----BEGIN [A-Z0-9 ]{0,30}PRIVATE KEY-----"),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-", "xox[abprs]-[0-9]{6,}-[0-9A-Za-z-]{10,}"),
    SecretRule("google", "AIza", "AIza[0-9A-Za-z_-]{35}"),
    SecretRule("stripe", "[rs]k_live_", "[rs]k_live_[0-9A-Za-z]{16,}"),
    # Looks ahead once for each run of letters, so that runs full of "eyJ" take no longer than others.
    SecretRule("jwt", "eyJ", r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10})"
                             r"[A-Za-z0-9_-]*?(eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++)", part=1),
]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: list[SecretRule] = RULES) -> DataFrame:
    """doc_id and spans of every document, by start and rule.

    Spans of one rule never overlap, those of different rules may. Null and empty texts have none.
    """
    automaton = compile_rules([(r.mark, r.ignore_case) for r in rules])

    def start():
        exact = [re.compile(r.pattern, re.ASCII) for r in rules]

        def work(rows: pa.RecordBatch) -> dict:
            texts = rows.column("text").to_pylist()
            hits = automaton.find([(t or "").encode("utf-8", "replace") for t in texts])
            spans = [sorted((m.start(r.part), k, m.end()) for k, r in enumerate(rules) if hit >> k & 1
                            for m in exact[k].finditer(text) if r.valid(m)) if hit else []
                     for text, hit in zip(texts, hits.tolist())]
            return {"doc_id": rows.column("doc_id"),
                    "spans": [[{"kind": rules[k].name, "start": a, "end": b, "exact": rules[k].general} for a, k, b in s] for s in spans]}
        return work

    return map_texts(documents(docs, id_col, text_col), start,
                     f"doc_id {id_type(docs, id_col)}, spans {SPANS}")


def secret_spans(spark, tables_dir: str) -> DataFrame:
    """Secrets in every document of the tables."""
    return span_digest(find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet")), ["assign", "access", "hex"])
