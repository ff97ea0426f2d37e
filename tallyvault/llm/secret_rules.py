"""Regex rules for secret detection."""

import hashlib
import re
from dataclasses import astuple, dataclass, replace


@dataclass(frozen=True)
class SecretRule:
    """Detects secrets in capture `group` of each leftmost, non-overlapping match of `pattern`.

    Secrets shorter than `min_length` are ignored. The reported span covers only the secret, or the entire match if
    `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """The kind plus a hash of all fields, so that any change to the rule invalidates earlier results."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end of each finding, in code points."""
        return [
            match.span(0 if self.whole_match else self.group)
            for match in re.finditer(self.pattern, text, re.ASCII)
            if match.end(self.group) - match.start(self.group) >= self.min_length
        ]


# Values assigned to credential-like names, cloud access key ids, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Adds the published formats for PEM private keys, common tokens, and credentials in URLs and headers.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s\\]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("github_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)@", 1),
    SecretRule("bearer", r"Bearer +([A-Za-z0-9+/_.~=-]{20,})", 1),
)

# Reports cover the whole assignment, including the name, whereas redaction masks only the value.
REPORT_RULES = tuple(replace(rule, whole_match=rule.kind == "assign") for rule in RULES)
