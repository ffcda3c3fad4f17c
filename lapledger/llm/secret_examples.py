"""Synthetic secrets and hard negatives in realistic contexts, for training when no labelled findings exist.

All values are random and are not valid credentials. Token formats follow their issuers' public documentation.
"""

import random
import string
import uuid
from collections.abc import Iterator

_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "-_"

# Token formats as (prefix, alphabet, length of the random part).
_TOKEN_FORMATS = (
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _URL_SAFE, 20),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("sk-", _ALPHANUMERIC, 48),
    ("xoxb-", _ALPHANUMERIC + "-", 50),
    ("AIza", _URL_SAFE, 35),
    ("ASIA", string.ascii_uppercase + string.digits, 16),
    ("eyJhbGciOiJIUzI1NiJ9.eyJ", _URL_SAFE + ".", 80),
    ("", _BASE64, 40),
    ("", _BASE64, 64),
    ("", _ALPHANUMERIC, 32),
    ("", _ALPHANUMERIC, 24),
)
_SECRET_NAMES = (
    "password",
    "pwd",
    "DB_PASS",
    "passphrase",
    "client_secret",
    "auth",
    "access_key",
    "PASSWORD",
    "Token",
)
_PLAIN_NAMES = (
    "name",
    "id",
    "version",
    "path",
    "class",
    "date",
    "host",
    "USER",
    "Title",
    "ref",
    "Note",
    "timeout",
)
_ASSIGNMENTS = (
    ("{}=", ""),
    ("{} = ", ""),
    ('{} = "', '"'),
    ("{}: ", ""),
    ('"{}": "', '",'),
    ("{}='", "';"),
)


def generated_findings(
    count: int, seed: int = 0
) -> Iterator[tuple[str, int, int, bool]]:
    """Yield short (text, start, end, is_secret) examples, where the span holds a secret or a hard negative."""
    rng = random.Random(seed)
    for i in range(count):
        is_secret = i % 5 < 2
        before, value, after = (
            _generate_secret(rng) if is_secret else _generate_hard_negative(rng)
        )
        before = (_random_prose(rng) + rng.choice(" \n")).lstrip() + before
        after += (rng.choice((" ", "\n", ". ", ", ")) + _random_prose(rng)).rstrip()
        yield before + value + after, len(before), len(before + value), is_secret


def _generate_secret(rng: random.Random) -> tuple[str, str, str]:
    if rng.random() < 0.7:
        prefix, alphabet, length = rng.choice(_TOKEN_FORMATS)
        token = prefix + _random_string(rng, alphabet, length)
        if rng.random() < 0.6:
            return rng.choice(("", "", "Authorization: Bearer ")), token, ""
        return _random_assignment(rng, _SECRET_NAMES + _PLAIN_NAMES, token)
    # Passwords are short and can only be identified from their context.
    passphrase = (
        _random_word(rng).title()
        + _random_word(rng)
        + rng.choice("!#$_-")
        + _random_digits(rng, 2)
    )
    password = rng.choice(
        (passphrase, _random_string(rng, _ALPHANUMERIC + "!#$%*", rng.randint(8, 18)))
    )
    if rng.random() < 0.25:
        scheme = rng.choice(("postgres", "mysql", "https"))
        return (
            f"{scheme}://{_random_word(rng)}:",
            password,
            f"@{_random_word(rng)}.example.org",
        )
    return _random_assignment(rng, _SECRET_NAMES, password)


def _generate_hard_negative(rng: random.Random) -> tuple[str, str, str]:
    words = [_random_word(rng) for _ in range(rng.randint(2, 4))]
    if rng.random() < 0.1:
        placeholders = (
            "${" + "_".join(words).upper() + "}",
            "<" + "-".join(words) + ">",
            "*" * rng.randint(6, 14),
        )
        return _random_assignment(
            rng,
            _SECRET_NAMES,
            rng.choice((*placeholders, f"{words[0]}.get_{words[1]}()")),
        )
    value = rng.choice(
        (
            "".join(words),
            "".join(words).upper(),
            "".join(map(str.title, words)) + _random_digits(rng, rng.randint(0, 2)),
            "_".join(words).upper(),
            "-".join([*words, _random_digits(rng, 4)]),
            "/" + "/".join(words) + f"_v{_random_digits(rng, 1)}.txt",
            f"https://{words[0]}.example.com/{words[1]}/{_random_digits(rng, 4)}?page={_random_digits(rng, 1)}",
            f"{words[0]}{words[1]}.{_random_digits(rng, 2)}@mail{_random_digits(rng, 1)}.example.net",
            f"20{_random_digits(rng, 2)}-0{_random_digits(rng, 1)}-1{_random_digits(rng, 1)}T12:30:00.{_random_digits(rng, 3)}Z",
            f"v{_random_digits(rng, 1)}.{_random_digits(rng, 2)}.{_random_digits(rng, 1)}-{words[0]}.{_random_digits(rng, 2)}",
            ".".join(str(rng.randrange(256)) for _ in range(4)),
            "+" + "-".join(_random_digits(rng, length) for length in (2, 3, 3, 4)),
            _random_digits(rng, rng.randint(8, 20)),
            str(uuid.UUID(int=rng.getrandbits(128))),
        )
    )
    return (
        ("", value, "")
        if rng.random() < 0.5
        else _random_assignment(rng, _PLAIN_NAMES, value)
    )


def _random_assignment(
    rng: random.Random, names: tuple[str, ...], value: str
) -> tuple[str, str, str]:
    before, after = rng.choice(_ASSIGNMENTS)
    return before.format(rng.choice(names)), value, after


def _random_prose(rng: random.Random) -> str:
    suffixes = ("", "", "", "", "", ",", ".", "é", " |", "#", "*")
    return " ".join(
        _random_word(rng) + rng.choice(suffixes) for _ in range(rng.randint(0, 7))
    )


def _random_word(rng: random.Random) -> str:
    onsets = (*"bcdfghklmnprstvwz", "th", "st", "ch", "qu", "")
    codas = ("", "", "n", "r", "s", "t", "nd", "ng")
    return "".join(
        rng.choice(onsets) + rng.choice("aeiouy") + rng.choice(codas)
        for _ in range(rng.randint(1, 3))
    )


def _random_digits(rng: random.Random, length: int) -> str:
    return _random_string(rng, string.digits, length)


def _random_string(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))
