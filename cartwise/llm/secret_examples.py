"""Synthetic training data for the secret tagger: random credentials and hard negatives in context.

Real secrets are rare and must not be stored, so every value here is randomly generated.
"""

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

Example = tuple[str, list[tuple[int, int]]]

# The placeholders <x8> and <x8-12> expand to 8, or 8 to 12, random characters from alphabet x.
ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "l": string.ascii_lowercase,
    "U": string.ascii_uppercase,
    "m": string.ascii_lowercase + string.digits,
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "p": string.punctuation.replace("{", "") + "«»—…•“”’©→",
    "u": string.ascii_letters + string.digits + "-_",
}
# Formats that identify a secret regardless of context.
VENDOR_KEY_FORMATS = (
    "ghp_<a36>",
    "gho_<a36>",
    "glpat-<u20>",
    "npm_<a36>",
    "hf_<a34>",
    "sk-<a32-48>",
    "sk_live_<a24>",
    "xoxb-<d12>-<d12>-<a24>",
    "AIza<u35>",
    "eyJ<u17-33>.eyJ<u20-60>.<u43>",
)
# Formats that count as secrets only inside one of the templates below.
GENERIC_KEY_FORMATS = (
    "<a20-40>",
    "<b40>",
    "<b22>==",
    "<b43>=",
    "<h32-64>",
    "<H32-64>",
    "<m20-32>",
    "<u24-43>",
)
PASSWORD_FORMATS = (
    "<U1><l4-8><d2-4>",
    "<l5-9><d1-4>",
    "<a8-16>",
    "<l2><d1><l3><d1><l1-3>",
)
KEY_TEMPLATES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "X-Api-Key: {}",
    'token = "{}"',
    "client_secret={}",
    "secret_access_key = {}",
    "private_key: '{}'",
    '"auth": "{}"',
    "--api-key {}",
    "the access token is {}",
    "use the key {}",
    "credentials: {}",
)
PASSWORD_TEMPLATES = (
    "password: {}",
    "the password is {}",
    "my passphrase is {}",
    "pwd={}",
    "db_pass = '{}'",
    "--password {}",
    "postgres://<l4-8>:{}@<l4-8>.example.com/<l4>",
    "log in with password {}",
    "mysql://<l4-8>:{}@<l5-9>:<d4>",
    "das Passwort ist {}",
    "mot de passe : {}",
    "contraseña: {}",
)
NON_SECRET_FORMATS = (
    "<h8>-<h4>-<h4>-<h4>-<h12>",
    "commit <h7-12>",
    "<l3-9>.<d2>@<l4><d1>.example.com",
    "<d4-19>",
    "<d13-16>",
    "<d1-3>.<d1-3>.<d1-3>.<d1-3>",
    "+<d1> (<d3>) <d3>-<d4>",
    "<d4>-<d2>-<d2>T<d2>:<d2>",
    "https://<l5-9>.example.org/<l4>/<d4>?page=<d1>",
    "http://<l5-9>:<d4>/<l4>",
    "#<h6>",
    "get<U1><l4-8><U1><l4-9><U1><l3-7>",
    "version <d1>.<d1-2>",
    "<l3-6><d1-3>",
    "<l14-30>",
    "<U12-26>",
    "<U1><l12-24>",
    "<U1><l4-8><d1-4>",
    "name = <l4-9>",
    'host: "<l5-9><d1>"',
    "timeout = <d2-4>",
    "user=<l4-7><d2>",
    "the password is required",
    "my password is too short",
    "a secret <l4-9>",
    "the access token is missing",
    "use the key <l3-8>",
    "token count: <d2-4>",
    "log in with password <l5-10>",
    "the bearer of <l4-8>",
    "password: ${<U6-9>}",
    "<l4>_<l5>_<l3>",
    "<U2><d6>",
)
# Source code and markup lines that contain no secrets.
CODE_TEMPLATES = (
    "def __<l3-6>__(self, <l4>):",
    "__<l3-7>__ = ['<U3-5><l4-8>', '<l5>']",
    "class <U3-6><l4-9>:",
    "<l3-6><U1><l1-2><U1><l4-8>(<l3>)",
    "`<l3-6><U1><l3-6>` <l4>",
    "<U1><l3-8><U3-5><l4-8><U1><l5>",
    "<l4-8> = <l3-8>.<l3-8>(<l1>, <d1>)",
    'self.<l3-8> = "<l3-9>"',
    "<U3-8>_<U3-8> = <d1-5>",
    "if <l3-6> == <d1-3>:",
    "# <l3-9> <l2-7>",
    "<p1-3>",
    "<p2-9>",
    "<l3-8><p1-3><l3-8>",
    "0x<H2-8>",
    "/<l3>/<l5><d1>/<l4>_<l3>.<l2-3>",
    "<l4>: <U1><l4-8>",
    "<l3-6><d2>.<l4>(<l3>)",
    "password = <l4-7>.<l3-8>()",
    "token = <l3-5>_token(<l4>)",
    '"<l3-8>": "<U1><l3-8>-<U1><l4-7>"',
    r"'<l4>\r\n<U1><l2>-<l5>'",
    r"[\x<h2>-\x<h2>]",
    "[0-9a-fA-F]",
    "[a-zA-Z0-9]",
    "</<l1-4>>",
    "key = <l3-7>[<d1>]",
    *(char * length for char in "-_=*/+" for length in (2, 5, 24)),
)
PROSE_LINES = (
    "Please read the notes before you start, and tell us what you think.",
    "The meeting was moved to Tuesday. Nobody had told the caterers about it!",
)
_FIELD = re.compile(r"<(\w)(\d+)(?:-(\d+))?>")


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(ALPHABETS[match[1]], k=length))

    return _FIELD.sub(expand_placeholder, template)


def _generate_snippet(rng: Random) -> tuple[str, str, str]:
    """Return a random (prefix, secret, suffix). The secret is empty for negative examples."""
    choices = [
        (("{}",), VENDOR_KEY_FORMATS),
        (KEY_TEMPLATES, VENDOR_KEY_FORMATS + GENERIC_KEY_FORMATS + GENERIC_KEY_FORMATS),
        (PASSWORD_TEMPLATES, PASSWORD_FORMATS),
        (NON_SECRET_FORMATS, ("",)),
        (CODE_TEMPLATES, ("",)),
    ]
    templates, secret_formats = rng.choices(choices, weights=(1, 2, 2, 5, 4))[0]
    context = _fill_template(rng.choice(templates), rng)
    prefix, _, suffix = (context.upper() if rng.random() < 0.15 else context).partition(
        "{}"
    )
    return prefix, _fill_template(rng.choice(secret_formats), rng), suffix


def generate_synthetic_examples(
    count: int, prose: Sequence[str] = (), seed: int = 0
) -> Iterator[Example]:
    """Yield short prose, configuration and code samples with their secret spans.

    ``prose`` provides secret-free lines in which to embed the snippets.
    """
    rng, prose = Random(seed), [*prose, *PROSE_LINES]
    for _ in range(count):
        line_ending = rng.choice(("", "", "\n", ";\n"))
        words = [] if line_ending else rng.choice(prose).split()
        insert_index = rng.randint(0, len(words))
        text = "".join(f"{word} " for word in words[:insert_index])
        spans = []
        for _ in range(rng.randint(1, 3) if line_ending else 1):
            prefix, secret, suffix = _generate_snippet(rng)
            if secret:
                spans.append((len(text + prefix), len(text + prefix + secret)))
            text += (
                prefix
                + secret
                + suffix
                + (line_ending or rng.choice(("", "", "", ".", ",")))
            )
        yield " ".join([text, *words[insert_index:]]), spans
