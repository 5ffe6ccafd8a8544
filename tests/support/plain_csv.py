"""Reference implementation for parsing, loading and splitting a single input CSV file."""

import math

from tests.support import plain

COLUMN_ALIASES = ("emotion", "label", "class", "target"), (
    "pixels",
    "pixel",
    "pixel_values",
)


def parse(content):
    """Return the delimiter, the header and the records truncated or padded to the header length."""
    text = (content or b"").decode(errors="replace").removeprefix("\ufeff")
    first_line = next(filter(None, text.replace("\r\n", "\n").split("\n")), "")
    delimiter = max(",;\t|", key=first_line.count)
    records, cells, in_quotes, at_cell_start, offset = [], [], False, True, 0
    while offset < len(text):
        char = text[offset]
        pair = text[offset : offset + 2]
        offset = offset + 1
        if not in_quotes and pair == "\r\n":
            continue
        if not in_quotes and char == "\n":
            records, cells, at_cell_start = records + [cells], [], True
            continue
        cells = cells or [""]
        if in_quotes and pair == '""':
            cells[-1], offset = cells[-1] + '"', offset + 1
        elif char == '"' and (in_quotes or at_cell_start):
            in_quotes = not in_quotes
        elif char == delimiter and not in_quotes:
            cells.append("")
        else:
            cells[-1] += char
        at_cell_start = char == delimiter and not in_quotes
    header, *data_records = [record for record in records + [cells] if record] or [[]]
    return (
        delimiter,
        header,
        [(record + [""] * len(header))[: len(header)] for record in data_records],
    )


def parse_cells(file_id, content):
    delimiter, header, records = parse(content)
    return [
        (file_id, record_no, column_no, delimiter, header[column_no], cell or None)
        for record_no, record in enumerate(records)
        for column_no, cell in enumerate(record)
    ]


def _resolve_column(header, aliases, rule):
    names = [name.lower().strip() for name in header]
    index_by_name = {name: index for index, name in enumerate(names)}
    match_fn = str.__contains__ if rule == "splitter" else str.endswith
    exact_matches = [
        index_by_name[alias] for alias in aliases if alias in index_by_name
    ]
    partial_matches = [
        index
        for index, name in enumerate(
            name.replace(" ", "").replace("-", "_") for name in names
        )
        if name
        and any(match_fn(name, alias) or match_fn(alias, name) for alias in aliases)
    ]
    return next(iter(exact_matches + partial_matches), None)


def resolve_columns(header, rule):
    return [_resolve_column(header, aliases, rule) for aliases in COLUMN_ALIASES]


def _extract_columns(content, rule):
    _, header, records = parse(content)
    indexes = resolve_columns(header, rule)
    return (
        None
        if None in indexes
        else [[record[index] for record in records] for index in indexes]
    )


def load(content):
    """Return the file status, image side length and a (label, image or None) pair per record."""
    columns = _extract_columns(content, "loader")
    if not columns or not columns[0]:
        return "no_records" if columns else "no_columns", None, []
    labels = list(map(plain.label_of, columns[0]))
    n_pixels = len(plain.tokenize(columns[1][0]))
    side = math.isqrt(n_pixels)
    if None in labels or not side or side**2 != n_pixels:
        return "bad_label" if None in labels else "bad_side", None, []
    images = map(plain.image_of, columns[1])
    validated_images = [
        image if image is not None and len(image) == side else None for image in images
    ]
    return "ok", side, list(zip(labels, validated_images))


def samples(file_id, content):
    _, side, records = load(content)
    return [
        (file_id, record_no, label, side, " ".join(map(str, image.repeat(3))))
        for record_no, (label, image) in enumerate(records)
        if image is not None
    ]


def _cannot_stratify(left_counts, right_counts):
    sizes = [a + b for a, b in zip(left_counts, right_counts) if a + b]
    return (
        not sizes or 1 in sizes or min(sum(left_counts), sum(right_counts)) < len(sizes)
    )


def split(content):
    """Return the file status and, for a valid file, its split sizes and class counts."""
    columns = _extract_columns(content, "splitter")
    null_stats = (None,) * 4
    if not columns:
        return "no_columns", *null_stats
    for column, status in zip(columns, ("missing_label", "missing_pixels")):
        if plain.NULL_VALUES & set(column):
            return status, *null_stats
    labels = plain.coerce_labels(columns[0])
    if None in labels:
        return "bad_label", *null_stats
    quotas = plain.quotas(labels)
    classes = sorted(set(labels))
    train, val, test = (
        [quotas[name, c] for c in classes] for name in ("train", "val", "test")
    )
    if _cannot_stratify(train, list(map(sum, zip(val, test)))) or _cannot_stratify(
        val, test
    ):
        return "too_small", *null_stats
    class_counts = " ".join(
        "{}:{}/{}/{}".format(*row) for row in zip(classes, train, val, test)
    )
    return "ok", sum(train), sum(val), sum(test), class_counts
