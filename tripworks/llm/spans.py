"""SQL expressions for locating and redacting regex matches in text.

A span is a struct with at least `kind`, `start` and `end`. Positions are zero-based code point
offsets, and `end` is exclusive. All expressions are evaluated per row, in time nearly linear in the
text length regardless of the number of spans.
"""

from tripworks.functions.macro import Macro, let, literal

CONTEXT_CHARACTERS = 40

_PAGE = 1024


def _prefix_scan_sql(values: str, combine: str) -> str:
    """Build an inclusive prefix scan by doubling. `combine` is a template over `{0}` and `{1}`."""
    stride = "shiftleft(1, level)"
    step = f"IF(i < {stride}, item, {combine.format('item', f'scanned[i - {stride}]')})"
    levels = "sequence(0, CAST(log2(greatest(size(given), 1)) AS INT))"
    scan = f"(scanned, level) -> transform(scanned, (item, i) -> {step})"
    return let.sql("given", values, f"aggregate({levels}, given, {scan})")


@Macro
def matches(text: str, pattern: str) -> str:
    """Return the leftmost non-overlapping matches of a pattern in non-null text.

    Each match has a `start`, `end` and `value`, plus the `context` on both sides, truncated at the
    neighbouring matches.
    """
    lengths = "transform(found, (hit, i) -> length(gaps[i]) + length(hit))"
    match_structs = f"""transform(found, (hit, i) -> named_struct(
        'start', ends[i] - length(hit), 'end', ends[i], 'value', hit,
        'context', concat(
            right(gaps[i], {CONTEXT_CHARACTERS}), ' ', left(gaps[i + 1], {CONTEXT_CHARACTERS}))))"""
    with_offsets = let.sql(
        "ends", _prefix_scan_sql(lengths, "{0} + {1}"), match_structs
    )
    with_gaps = let.sql("gaps", f"split({text}, {literal(pattern)})", with_offsets)
    match_values = f"regexp_extract_all({text}, {literal(pattern)}, 0)"
    return let.sql("found", match_values, f"IF(size(found) = 0, array(), {with_gaps})")


@Macro
def in_reading_order(spans: str) -> str:
    """Stable-sort spans by start, then by descending length.

    Each element is a struct of the `span` and `covered`, the maximum end of the preceding spans.
    """
    key_fn = "(span, i) -> struct(span.start AS start, -span.end AS reach, i AS tie, span AS span)"
    max_ends = _prefix_scan_sql(
        "transform(ranked, entry -> entry.span.end)", "greatest({0}, {1})"
    )
    with_coverage = """transform(ranked, (entry, i) ->
        named_struct('span', entry.span, 'covered', IF(i = 0, 0, reached[i - 1])))"""
    sorted_spans = f"sort_array(transform({spans}, {key_fn}))"
    return let.sql("ranked", sorted_spans, let.sql("reached", max_ends, with_coverage))


@Macro
def redacted(text: str, spans: str) -> str:
    """Replace each span with its kind, e.g. `[EMAIL]`. Overlapping spans merge into the first."""
    # Indexing into a UTF-8 string scans from the start, so split long text into fixed-size pages.
    first_page = f"CAST(place.covered DIV {_PAGE} AS INT)"
    page_count = f"CAST(place.span.start DIV {_PAGE} AS INT) - {first_page} + 1"
    gap = f"""substring(
        array_join(slice(pages, {first_page} + 1, {page_count}), ''),
        place.covered % {_PAGE} + 1, place.span.start - place.covered)"""
    parts = f"""transform(
        filter(subject.places, place -> place.span.start >= place.covered),
        place -> concat({gap}, '[', upper(place.span.kind), ']'))"""
    tail = "substring(subject.body, array_max(subject.places.span.end) + 1)"
    pages = f"regexp_extract_all(subject.body, '(?s).{{1,{_PAGE}}}+', 0)"
    redacted_text = let.sql("pages", pages, f"concat(array_join({parts}, ''), {tail})")
    inputs = f"named_struct('body', {text}, 'places', {in_reading_order.sql(spans)})"
    return let.sql(
        "subject",
        inputs,
        f"IF(size(subject.places) = 0, subject.body, {redacted_text})",
    )
