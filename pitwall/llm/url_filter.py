"""Judge page addresses by host and path rules, then by a weighted vocabulary.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over an address. Only
terms that stand by themselves count, with no letter or digit on either side: one strict term,
or several different soft ones, reject the page.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of addresses that reject a page by themselves.
STRICT = tuple("""
camgirl camgirls casino casinos cialis escort escorts hentai milf porn porno pornografia pornographie pornos spielautomaten
sportsbook tragaperras viagra warez xxx
""".split())
#: Words that reject a page only together with another one, in English, German, French and Spanish.
SOFT = tuple("""
ads adult adults bet bets betting bonus cam cams cheap crack cracked dating deal erotic farm free gambling jackpot keygen loan loans
naked nude nudes payday pharmacy pill pills poker replica sex sexy slot slots spam torrent torrents track tracker win winner
billig erotik gewinn gratis kostenlos kredit nackt pillen wetten
gagner gratuit paris-sportifs pilules rencontres sexe
apuestas barato citas desnuda desnudas ganar pastillas sexo
""".split())


def vocabulary(strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT, needed: int = 2) -> dict[str, int]:
    """Term weights: an address is rejected from a sum of ``needed`` over its different terms."""
    return dict.fromkeys(soft, 1) | dict.fromkeys(strict, needed)


def _ruled(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str, str] | None:
    """The longest rule that fits, and its verdict."""
    fits, at = [], 0
    while host:
        own = host[at:]
        fits += [(len(own) + len(start), len(own), own + start, verdict) for start, verdict in rules.get(own, ())
                 if path.startswith(start)]
        if (dot := host.find(".", at)) < 0:
            break
        at = dot + 1
    return max(fits)[2:] if fits else None


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], weights: dict[str, int] | None = None,
               needed: int = 2) -> DataFrame:
    """Allow or block every page by its url.

    ``rules`` has (host, start of the path, allow or block). A rule fits its host and all
    subdomains; of those that fit, the longest decides, at equal length the one with the longer
    host. Without one, the terms of ``weights`` decide over host, path, query and fragment.

    Returns page_id, host (in lower case), path, rule (host and path, or NULL), verdict and
    terms (those found). A url that is NULL or has no "://" has an empty host and path, fits no
    rule and, having no terms, is allowed. Other columns are not read.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for host, start, verdict in rules:
        by_host.setdefault(host, []).append((start, verdict))
    weights = vocabulary(needed=needed) if weights is None else weights
    finder = ahocorasick.Automaton()
    for term in weights:
        finder.add_word(term, term)
    finder.make_automaton()

    def found(text: str) -> list[str]:
        return sorted({term for end, term in (finder.iter(text) if weights else ())
                       if not text[end - len(term):end - len(term) + 1].isalnum() or end + 1 == len(term)
                       if not text[end + 1:end + 2].isalnum()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ruled, verdicts, terms = [], [], []
            for host, path, rest in zip(*(batch.column(c).to_pylist() for c in ("host", "path", "rest")), strict=True):
                rule = _ruled(host, path, by_host)
                terms.append(found(rest.lower()))
                ruled.append(rule and rule[0])
                verdicts.append(rule[1] if rule else "block" if sum(weights[t] for t in terms[-1]) >= needed else "allow")
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "host", "path")), pa.array(ruled, pa.string()),
                 pa.array(verdicts, pa.string()), pa.array(terms, pa.list_(pa.string()))],
                ["page_id", "host", "path", "rule", "verdict", "terms"])

    rest = F.expr("coalesce(if(instr(url, '://') > 0, substring(url, instr(url, '://') + 3), ''), '')")
    parts = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).select("page_id", rest.alias("rest"))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return parts.select("page_id", F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), upper, lower).alias("host"),
                        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"), "rest").mapInArrow(
        run, "page_id long, host string, path string, rule string, verdict string, terms array<string>")
