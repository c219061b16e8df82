"""A plain-Python statement of how extract lines load, for comparison with Spark."""

from tarmac.schema import RAW_COLUMNS


def split(line):
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields, not quoted


def value(field):
    if field == "":
        return None
    if len(field) >= 2 and field[0] == '"' and field[-1] == '"':
        return field[1:-1].replace('""', '"')
    return field


def load(lines):
    """``lines``: iterable of (line_id, file_name, line_no, line). Returns (records, bad)."""
    headers = {}
    for _, f, n, line in lines:
        if n == 1:
            headers[f] = (line, [value(x) for x in split(line)[0]])
    records, bad = [], []
    for line_id, f, n, line in lines:
        if n == 1 or line == "":
            continue
        header_line, header = headers.get(f, (None, None))
        if header_line is not None and line == header_line:
            continue
        fields, closed = split(line)
        count = len(fields) if closed else None
        ok = (header is not None and len(header) == len(RAW_COLUMNS)
              and sorted(header) == sorted(RAW_COLUMNS))
        if ok and closed and count == len(header):
            by_name = dict(zip(header, fields))
            records.append((f, n, *[value(by_name[c]) for c in RAW_COLUMNS]))
        else:
            bad.append((line_id, f, n, line, count))
    return records, bad
