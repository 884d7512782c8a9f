"""Threshold-based quality rules, compiled into a single projection of built-in Spark functions.

The rules follow those published for the Gopher corpus (Rae et al., 2021).
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm.documents import let_sql, with_struct_fields, words_sql


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of the ``COUNTS`` metrics, or on its ratio to another."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def broken(self) -> str:
        """Build the SQL violation predicate. Cross-multiplying decimal bounds keeps ties exact."""
        unknown_metrics = {self.count, self.per or self.count} - COUNTS.keys()
        if unknown_metrics:
            raise ValueError(
                f"rule {self.name} uses {sorted(unknown_metrics)}, which is not counted"
            )
        denominator = f"counts.{self.per}" if self.per else "1"
        bounds = (("<", self.at_least), (">", self.at_most))
        predicates = [
            f"counts.{self.count} {op} {bound} * {denominator}"
            for op, bound in bounds
            if bound is not None
        ]
        return " OR ".join(predicates) or "false"


RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
    Rule("odd_word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("few_letters", "n_letterless_words", per="n_words", at_most=0.2),
    Rule("capitals", "n_capital_runs", per="n_words", at_most=0.5),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the be to of and that have with a in is it for on was as
    der die das und in den von zu mit ist des sich auf für nicht ein
    le la les de des et un une du en est que dans pour qui pas
    el la los las de que y en un una por con del se no para
""".split()


def _adjacent_duplicates_sql(array_sql: str, key: str) -> str:
    """Build SQL for the items of a sorted array whose ``key`` template matches a neighbour's."""
    item_key, prev_key, next_key = (
        key.format(x) for x in ("item", "get(run, i - 1)", "get(run, i + 1)")
    )
    return let_sql(
        f"filter(run, (item, i) -> {item_key} = {prev_key} OR {item_key} = {next_key})",
        run=array_sql,
    )


def _repeated_word_count_sql() -> str:
    """Build SQL that counts the words covered by trigrams that occur more than once.

    Candidates are found by sorting packed (hash, position) integers; only their words are compared.
    """
    trigram = "words[at], words[at + 1], words[at + 2]"
    packed_key = f"shiftleft(bigint(hash({trigram})), 32) | at"
    sorted_keys = (
        f"sort_array(transform(sequence(0, size(words) - 3), at -> {packed_key}))"
    )
    candidates = _adjacent_duplicates_sql(sorted_keys, "shiftright({}, 32)")
    positions = f"transform({candidates}, suspect -> int(suspect & {2**32 - 1}))"
    phrase = f"named_struct('phrase', concat_ws(' ', {trigram}), 'at', at)"
    duplicates = _adjacent_duplicates_sql(
        f"sort_array(transform({positions}, at -> {phrase}))", "{}.phrase"
    )
    covered_positions = f"flatten(transform({duplicates}, hit -> array(hit.at, hit.at + 1, hit.at + 2)))"
    return f"if(size(words) < 4, 0, size(array_distinct({covered_positions})))"


# Metric definitions, as SQL over a document's ``body``, ``words`` and non-blank ``lines``.
COUNTS = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": "regexp_count(body, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _repeated_word_count_sql(),
    "n_stop_words": "size(stop_words)",
    "n_letterless_words": r"size(filter(words, word -> NOT word RLIKE r'\p{L}'))",
    "n_capital_runs": r"regexp_count(body, r'\p{Lu}\p{Lu}+')",
    "n_lines": "size(lines)",
    "n_bullet_lines": r"size(filter(lines, line -> line RLIKE r'^\s*+[-*•‣◦]\s'))",
    "n_ellipsis_lines": r"size(filter(lines, line -> line RLIKE r'(\.\.\.|…)\s*+$'))",
}


def quality_verdict_column(
    rules: Sequence[Rule] = RULES, stop_words: Iterable[str] = STOP_WORDS
) -> Column:
    """Return a struct of the ``COUNTS`` metrics, ``failed_rules`` and ``kept`` for ``text``."""
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    counts_sql = ", ".join(f"'{name}', bigint({expr})" for name, expr in COUNTS.items())
    violation_exprs = [
        f"if({rule.broken()}, {_sql_literal(rule.name)}, NULL)" for rule in rules
    ]
    fields_sql = ", ".join(f"'{name}', counts.{name}" for name in COUNTS)
    verdict_sql = let_sql(
        f"named_struct({fields_sql}, 'failed_rules', failed, 'kept', size(failed) = 0)",
        body="coalesce(string(text), '')",
        words=words_sql("body"),
        lines=r"filter(split(body, '\n'), line -> line RLIKE r'\S')",
        stop_words=f"filter(words, word -> word IN ({', '.join(map(_sql_literal, ['', *stop_word_forms]))}))",
        counts=f"named_struct({counts_sql})",
        failed=f"array_compact(array({', '.join(['string(NULL)', *violation_exprs])}))",
    )
    return F.expr(verdict_sql)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNTS`` metrics, ``failed_rules`` names and ``kept`` flag for each full text.

    Rows, including duplicates, are evaluated independently with no shuffle. Null text is treated
    as empty: its counts are zero, so it fails ``too_short`` but no ratio rule. Other columns may be
    null and pass through unless an added column replaces them. Empty input produces empty output.
    """
    return with_struct_fields(
        docs,
        quality_verdict_column(rules, stop_words),
        [*COUNTS, "failed_rules", "kept"],
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with their columns unchanged."""
    return docs.filter(quality_verdict_column(rules, stop_words)["kept"])


def _sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
