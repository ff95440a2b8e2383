"""Plain-Python restatement of the request rules, used as a brute-force check."""

import json

INVALID = "Invalid request body"
NO_PROMPT = "No prompt provided"
NOT_STRING = "Prompt must be a string"


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def decode(body):
    """(body_ok, prompt_kind, prompt) of one body."""
    if body is None:
        return False, None, None
    try:
        value = json.loads(body, object_pairs_hook=_no_repeats, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None, None
    if not isinstance(value, dict):
        return False, None, None
    if "prompt" not in value:
        return True, "absent", None
    p = value["prompt"]
    kind = ("null" if p is None else "string" if isinstance(p, str) else
            "boolean" if isinstance(p, bool) else "number" if isinstance(p, (int, float)) else
            "array" if isinstance(p, list) else "object")
    return True, kind, p if kind == "string" else None


def check(body):
    """(error, prompt) of one body."""
    ok, kind, prompt = decode(body)
    if not ok:
        return INVALID, None
    if kind == "absent":
        return NO_PROMPT, None
    value = json.loads(body, object_pairs_hook=_no_repeats)["prompt"]
    if not value:
        return NO_PROMPT, None
    if kind != "string":
        return NOT_STRING, None
    return None, prompt
