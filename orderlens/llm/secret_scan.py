"""Find secrets in texts: credential patterns, and tokens that look drawn at random.

Three patterns give the base findings:

- `assign`: a credential word, `:` or `=`, and a value of six or more characters;
- `access`: an access key id, `AKIA` and capitals or digits, 20 or more characters in all;
- `hex`: 24 or more lower-case hexadecimal digits.

A battery of tests adds `random` findings: tokens of 20 or more characters
without white space. Each token gets the narrowest encoding that fits it:
hexadecimal, base 32 or letters and digits in either case, or base 64. A secret
passes for uniform noise in that encoding, so none of three statistics may be extreme: chi-squared against a
uniform alphabet, the number of runs in the lower and upper half of the
alphabet, and the correlation of neighbouring symbols.

Short tokens pass such tests by luck, so each also needs evidence against being
ordinary writing. In words, a switch into capitals or digits is rare; the chance
of at least as many switches as seen is bounded (Chernoff) and grows smaller
with length. Letters of a single case switch into digits only, too rarely to tell
short keys from words. There the evidence is how much likelier the symbols are as
noise than as writing with its usual letters. The Benjamini-Hochberg rule then picks the largest set of tokens in
each class of encoding and length whose expected share of false finds stays
under `FALSE_FINDS`. It counts the tokens of all texts.

Everything is built-in column functions; texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.lineage import materialize

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

FALSE_FINDS = 0.001
SWITCH_RATE = 0.05   # share of letters in ordinary tokens that follow a switch into capitals or digits
EXTREME = 3.3        # standard errors; under 0.1 % of random tokens exceed it in one test
BINS_PER_UNIT, MOST_BINS = 4, 400   # evidence is binned by quarters of a power of ten

_CHUNK = 256         # matches listed at a time; adding one to a list copies the list
_SPANS = "array<struct<kind:int,start:int,stop:int,size:int,raw:string>>"
_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Pattern and symbols in order, narrowest first; the last one takes every other token.
_ENCODINGS = (("^[0-9]*$", _DIGITS), ("^([0-9a-f]+|[0-9A-F]+)$", _DIGITS + "abcdef"),
              ("^[A-Z2-7]+$", _UPPER + "234567"), ("^[a-z2-7]+$", _LOWER + "234567"),
              ("^[A-Z0-9]+$", _UPPER + _DIGITS), ("^[a-z0-9]+$", _LOWER + _DIGITS),
              ("", _UPPER + _LOWER + _DIGITS + "+/"))
_HEX, _SINGLE_CASE = 1, (2, 5)
# Percent of the letters a to z in English, German, French and Spanish prose, on average.
_LETTER_SHARES = (8.7, 1.4, 3.3, 4.7, 14.6, 1.4, 1.7, 3.1, 7.1, 0.35, 0.5, 4.5, 2.8, 7.6, 6.1, 1.9, 0.6, 6.6, 7.4, 6.8,
                  4.3, 1.2, 1.1, 0.2, 0.8, 0.5)


def _chunks(items: str) -> str:
    """First places of the chunks of a list that isn't empty."""
    return f"sequence(1, size({items}), {_CHUNK})"


def _matches(text: str, pattern: str, kind: int, group: int = 0) -> Column:
    """Leftmost matches that don't overlap: kind, first and last position, length of `group`, text of a token.

    Matches and the texts between them alternate, so their lengths add up to positions. They are listed in
    chunks, so that the time grows with the number of matches and not with its square.
    """
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    hits = f"regexp_extract_all({text}, '{quoted}', 0)"
    sizes = f"regexp_extract_all({text}, '{quoted}', {group})"
    return F.expr(f"""
        CASE WHEN {text} RLIKE '{quoted}' THEN transform(
            array(arrays_zip(slice(split({text}, '{quoted}', -1), 1, size({hits})), {hits}, {sizes})),
            every -> aggregate(
                {_chunks('every')},
                named_struct('at', 0, 'lists', cast(array() AS array<{_SPANS}>)),
                (done, low) -> aggregate(
                    slice(every, low, {_CHUNK}),
                    named_struct('at', done.at, 'found', cast(array() AS {_SPANS})),
                    (seen, m) -> named_struct(
                        'at', seen.at + length(m.`0`) + length(m.`1`),
                        'found', concat(seen.found, array(named_struct(
                            'kind', {kind}, 'start', seen.at + length(m.`0`),
                            'stop', seen.at + length(m.`0`) + length(m.`1`), 'size', length(m.`2`),
                            'raw', {"m.`1`" if kind == 3 else "cast(null AS string)"})))),
                    seen -> named_struct('at', seen.at, 'lists', concat(done.lists, array(seen.found)))),
                done -> flatten(done.lists)))[0]
        ELSE cast(array() AS {_SPANS}) END""")


def _tests(tokens: str) -> str:
    """SQL for the evidence of each token span: encoding, length class, bin, and whether it passes for noise."""
    encoding = " ".join(f"WHEN t.raw RLIKE '{p}' THEN {i}" for i, (p, _) in enumerate(_ENCODINGS[:-1]))
    alphabets = ", ".join(f"'{symbols}'" for _, symbols in _ENCODINGS)
    return f"""
    transform(transform(transform(transform(transform({tokens},
      t -> named_struct('start', t.start, 'stop', t.stop, 'raw', rtrim('=', t.raw))),
      t -> named_struct('start', t.start, 'stop', t.stop, 'raw', t.raw,
        'encoding', CASE {encoding} ELSE {len(_ENCODINGS) - 1} END)),
      t -> named_struct('start', t.start, 'stop', t.stop, 'raw', t.raw, 'encoding', t.encoding,
        'alphabet', array({alphabets})[t.encoding],
        'letters', split(IF(t.encoding = {_HEX}, lower(t.raw), translate(t.raw, '-_', '+/')), ''))),
      t -> named_struct('start', t.start, 'stop', t.stop, 'encoding', t.encoding, 'base', length(t.alphabet),
        'n', size(t.letters), 'codes', transform(t.letters, c -> instr(t.alphabet, c) - 1),
        'switches', length(regexp_replace(t.raw, '(?<=[a-z0-9+/_-])[A-Z]|(?<=[A-Za-z+/_-])[0-9]', '**'))
                    - length(t.raw))),
      t -> named_struct('start', t.start, 'stop', t.stop, 'encoding', t.encoding,
        'band', cast(least(floor(log2(greatest(t.n, 1)) * 2), 40) AS int),
        'noise', t.base > 10 AND t.n >= 16
            AND ({_chi_squared('t.codes', 't.n', 't.base')}) <= {EXTREME}
            AND abs({_runs('t.codes', 't.n', 't.base')}) <= {EXTREME}
            AND abs({_serial('t.codes', 't.n', 't.base')}) <= {EXTREME},
        'bin', {_evidence('t.switches', 't.n', 't.encoding', 't.codes', 't.base')}))"""


def _chi_squared(codes: str, n: str, base: str) -> str:
    """Standard errors by which the chi-squared statistic exceeds that of a uniform alphabet."""
    squares = f"aggregate(array_distinct({codes}), 0D, (s, v) -> s + power(size(filter({codes}, c -> c = v)), 2))"
    return f"({base} * {squares} / {n} - {n} - ({base} - 1)) / sqrt(2D * ({base} - 1) * ({n} - 1) / {n})"


def _runs(codes: str, n: str, base: str) -> str:
    """Standard errors of the number of changes between the halves of the alphabet; half are expected."""
    changes = (f"size(filter(sequence(1, {n} - 1), "
               f"i -> ({codes}[i] < {base} / 2) <> ({codes}[i - 1] < {base} / 2)))")
    return f"({changes} - ({n} - 1) / 2D) / sqrt(({n} - 1) / 4D)"


def _serial(codes: str, n: str, base: str) -> str:
    """Standard errors of the correlation between neighbouring symbols."""
    middle = f"(({base} - 1) / 2D)"
    products = (f"aggregate(sequence(1, {n} - 1), 0D, "
                f"(s, i) -> s + ({codes}[i] - {middle}) * ({codes}[i - 1] - {middle}))")
    return f"{products} / (sqrt({n} - 1D) * ({base} * {base} - 1) / 12D)"


def _likelihood(codes: str, base: str) -> str:
    """log10 of how much likelier the symbols are as noise than as writing of letters in one case, with some numbers.

    Codes under 26 are letters. By Markov's inequality, the chance that writing reaches a ratio is at most its inverse.
    A number goes on after each digit with even chance.
    """
    shares = ", ".join(f"{share / 100}D" for share in _LETTER_SHARES)
    into_digit = f"IF({codes}[i - 1] < 26, {SWITCH_RATE}D, 0.5D)"
    return (f"aggregate(sequence(1, size({codes}) - 1), 0D, (s, i) -> s - log10({base} * "
            f"IF({codes}[i] < 26, (1 - {into_digit}) * array({shares})[{codes}[i]], {into_digit} / 10)))")


def _evidence(switches: str, n: str, encoding: str, codes: str, base: str) -> str:
    """Bin of -log10 of a bound on the chance that ordinary writing looks like this.

    It is 0 without any switch and, where letters have both cases, without unusually many.
    """
    share = f"least({switches} / cast({n} AS double), 0.999D)"
    bound = (f"{n} * ({share} * ln({share} / {SWITCH_RATE}) "
             f"+ (1 - {share}) * ln((1 - {share}) / {1 - SWITCH_RATE})) / ln(10D)")
    return (f"cast(greatest(least(floor({BINS_PER_UNIT} * CASE WHEN {switches} = 0 THEN 0D "
            f"WHEN {encoding} BETWEEN {_SINGLE_CASE[0]} AND {_SINGLE_CASE[1]} THEN {_likelihood(codes, base)} "
            f"WHEN {switches} <= {SWITCH_RATE} * {n} THEN 0D ELSE {bound} END), {MOST_BINS}), 0) AS int)")


def _least_bins(findings: DataFrame) -> DataFrame:
    """The lowest bin of evidence to accept, per encoding and length class (Benjamini-Hochberg).

    Tokens are counted per bin first: at most 7 encodings x 41 lengths x 401 bins are left.
    """
    bins = (findings.select(F.explode("tested").alias("t"))
            .groupBy("t.encoding", "t.band", "t.bin").agg(F.count(F.lit(1)).alias("n")))
    listed = bins.groupBy("encoding", "band").agg(F.collect_list(F.struct("bin", "n")).alias("bins"))
    rule = f"""array_min(transform(filter(bins, b -> b.bin > 0 AND
        power(10D, -b.bin / {BINS_PER_UNIT}D) * aggregate(bins, 0L, (s, x) -> s + x.n)
        <= {FALSE_FINDS} * aggregate(bins, 0L, (s, x) -> s + IF(x.bin >= b.bin, x.n, 0L))), b -> b.bin))"""
    return listed.select("encoding", "band", F.expr(rule).alias("least")).where("least IS NOT NULL")


def find_secrets(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return the `carry` columns and `spans`, an array of (kind, start, stop) per row of `docs`.

    `docs` needs `text`; other columns, whatever their names, are ignored.
    `kind` is one of `KINDS`; positions count code points, `stop` is exclusive.
    Spans are ordered by start and then kind. A null or empty text has none,
    and repeated rows give repeated results. `random` spans that touch a base
    span are left out. Memory per row follows its text.
    """
    text = docs.select(F.struct(*carry).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    found = text.select("id", "text", _matches("text", ASSIGN, 0, 1).alias("assign"),
                        _matches("text", ACCESS, 1).alias("access"), _matches("text", HEX, 2).alias("hex"),
                        _matches("text", TOKEN, 3).alias("tokens"))
    base = found.select("id", "text", "tokens",
                        F.expr("concat(filter(assign, m -> m.size >= 6), access, hex)").alias("base"))
    tested = materialize(base.select("id", "base", F.expr(_tests("tokens")).alias("tested")))
    # Bounded: one row per encoding and length class, each with one integer, in a map of at most 287 entries.
    least = _least_bins(tested).agg(F.map_from_entries(F.collect_list(
        F.struct(F.struct("encoding", "band"), "least"))).alias("least"))
    added = F.expr("""transform(filter(tested, t -> t.noise
            AND t.bin >= coalesce(try_element_at(least, struct(t.encoding, t.band)), 2147483647)
            AND NOT exists(base, b -> b.start < t.stop AND t.start < b.stop)),
        t -> struct(t.start AS start, 3 AS kind, t.stop AS stop))""")
    spans = F.array_sort(F.concat(F.expr("transform(base, b -> struct(b.start AS start, b.kind AS kind, b.stop AS stop))"),
                                  added))
    names = F.array(*map(F.lit, KINDS))
    return (tested.select("id", "base", "tested", least.scalar().alias("least"))
            .select("id.*", F.transform(spans, lambda s: F.struct(
                names[s.kind].alias("kind"), s.start.alias("start"), s.stop.alias("stop"))).alias("spans")))


def span_text(spans: Column) -> Column:
    """Spans as `kind:start:stop`, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)))


def redact_secrets(docs: DataFrame, mark: str = "[removed]") -> DataFrame:
    """Return `docs` with every secret in `text` replaced by `mark`; `n_chars`, if there, is counted anew.

    All rows and columns stay; a null text stays null.
    """
    packed = docs.select(F.struct("*").alias("row"), "text")
    spans = find_secrets(packed, carry=("row",))
    # Texts are cut from what earlier chunks of spans have left: finding a position takes time from the start on.
    pieces = F.expr(f"""aggregate({_chunks('spans')},
        struct(0 AS at, row.text AS rest, cast(array() AS array<string>) AS texts),
        (done, low) -> aggregate(slice(spans, low, {_CHUNK}),
            struct(done.at AS at, cast(array() AS array<string>) AS kept),
            (seen, s) -> IF(s.start < seen.at,
                struct(greatest(seen.at, s.stop) AS at, seen.kept AS kept),
                struct(s.stop AS at, concat(seen.kept, array(
                    substring(done.rest, seen.at - done.at + 1, s.start - seen.at), '{mark}')) AS kept)),
            seen -> struct(seen.at AS at, substring(done.rest, seen.at - done.at + 1) AS rest,
                           concat(done.texts, array(array_join(seen.kept, ''))) AS texts)),
        done -> concat(array_join(done.texts, ''), done.rest))""")
    clean = F.when(F.size("spans") > 0, pieces).otherwise(F.col("row.text"))
    changed = {"text": clean, "n_chars": F.when(F.size("spans") > 0, F.length(clean).cast(
        docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars")) if "n_chars" in docs.columns else None}
    return spans.select(*[(changed[c] if c in changed else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
