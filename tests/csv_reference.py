"""A plain character-by-character reader of the drop CSV dialect, used as the reference."""


def parse_file(lines):
    """Records of a file given as its lines (``None`` for a NULL line).

    Returns ``(record_no, text, fields)`` per record; blank lines outside quotes are no record
    and a single NULL line is a zero-byte file.
    """
    return parse_whole(lines)[0]


def parse_whole(lines):
    """The records of a file, and whether it ends inside quotes; an unfinished record is the last one."""
    if len(lines) == 1 and lines[0] is None:
        return [], False
    text = "".join((line or "") + "\n" for line in lines)
    out, i, n, rec_no, inq = [], 0, len(text), 0, False
    while i < n:
        start = i
        fields, cur, inq, field_start = [], [], False, True
        while i < n:
            ch = text[i]
            if inq:
                if ch == "\\" and i + 1 < n and text[i + 1] in '"\\':
                    cur.append(text[i + 1])
                    i += 2
                elif ch == '"':
                    inq = False
                    i += 1
                else:
                    cur.append(ch)
                    i += 1
                continue
            if ch == "\n":
                break
            if ch == ",":
                fields.append("".join(cur))
                cur = []
                i += 1
                while i < n and text[i] == " ":
                    i += 1
                field_start = True
                continue
            if ch == '"' and field_start and not cur:
                inq = True
                field_start = False
                i += 1
                continue
            field_start = False
            cur.append(ch)
            i += 1
        record = text[start:i]
        i += 1
        if record == "":
            continue
        fields.append("".join(cur))
        rec_no += 1
        out.append((rec_no, record, fields))
    return out, inq
