"""Plain-Python restatement of the hand-off file rules, used as a brute-force check."""

import json
from decimal import ROUND_HALF_UP, Decimal


class _Num(str):
    pass


class _Int(str):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _loads(text):
    return json.loads(text, object_pairs_hook=_no_repeats, parse_float=_Num, parse_int=_Int,
                      parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))


def _record(rec):
    if not isinstance(rec, dict):
        return None
    out = []
    p = rec.get("product")
    if p is not None and (not isinstance(p, str) or isinstance(p, (_Num, _Int))):
        return None
    out.append(str(p) if p is not None else None)
    r = rec.get("total_revenue")
    if r is not None and not isinstance(r, (_Num, _Int)):
        return None
    out.append(None if r is None else Decimal(r).quantize(Decimal("0.01"), ROUND_HALF_UP))
    for key in ("total_quantity", "transaction_count"):
        v = rec.get(key)
        if v is not None and (not isinstance(v, (_Num, _Int)) or Decimal(v) % 1):
            return None
        out.append(None if v is None else int(Decimal(v)))
    a = rec.get("avg_quantity")
    if a is not None and not isinstance(a, (_Num, _Int)):
        return None
    out.append(None if a is None else float(a))
    return out


def records(content):
    """The list of records of a readable file, or None when unreadable."""
    if content is None:
        return None
    if not content.strip():
        return []
    try:
        if content.strip().startswith("["):
            values = _loads(content)
            if not isinstance(values, list):
                return None
        else:
            values = []
            for line in content.split("\n"):
                if line.endswith("\r"):
                    line = line[:-1]
                if line.strip():
                    values.append(_loads(line))
    except (ValueError, RecursionError):
        return None
    out = [_record(v) for v in values]
    return None if any(r is None for r in out) else out
