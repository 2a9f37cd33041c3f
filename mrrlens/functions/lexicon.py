"""Fixed vocabulary of the ticket-topic rules.

These values define the rule classifier's behaviour and must stay exactly as written:
the five topic labels in their tie-breaking order, each topic's literal terms (weight
1), the nine technical patterns (weight 3), the penalty phrases, the negation words and
the how-to cues looked for near a request for help.
"""

from __future__ import annotations

# Topic labels, in the order used for output columns and for breaking ties.
TOPICS = (
    "Billing and Payment",
    "Technical Issue",
    "Product Usage",
    "Account and Access",
    "General Feedback",
)

# Literal terms per topic (weight 1), in scoring order.
POSITIVE_TERMS = {
    "Billing and Payment": (
        "invoice", "billing", "payment", "charge", "refund", "credit", "receipt",
        "subscription", "renewal", "proration", "vat", "tax", "overbilled", "declined",
        "failed payment", "credit card", "billing address", "price", "cost", "fee",
        "upgrade cost", "downgrade", "plan change", "annual billing",
    ),
    "Technical Issue": (
        "bug", "error", "crash", "failure", "exception", "stack trace", "broken",
        "ssl error", "api error", "webhook", "integration", "sso error", "database error",
    ),
    "Product Usage": (
        "how to", "how do i", "tutorial", "guide", "best practice", "example", "configure",
        "setup", "set up", "export", "report", "dashboard customization", "workflow",
    ),
    "Account and Access": (
        "login", "password", "reset password", "forgot password", "mfa", "2fa", "sso",
        "single sign", "role", "permission", "access denied", "cannot access", "locked out",
        "account locked", "invite", "user management", "deactivate", "seat", "license",
        "org admin", "tenant", "unauthorized",
    ),
    "General Feedback": (
        "love", "great", "awesome", "terrible", "hate", "suggestion", "feedback",
        "improvement", "complain", "complaint", "praise", "recommend", "review",
        "ui cluttered", "pricing high", "expensive", "feature missing", "would like",
        "wish you had",
    ),
}

# Technical-issue patterns (weight 3, matched case-insensitively, never negated),
# scored after the Technical Issue literal terms, in this order.
TECHNICAL_PATTERNS = (
    r"\bfail(s|ed)?\s+to\s+load\b",
    r"\bdoes\s+not\s+load\b",
    r"\b(can't|cannot|won't)\s+load\b",
    r"\b(spinner|spinning\s+wheel|loading\s+forever|stuck\s+loading)\b",
    r"\b(timeout|timed\s*out|latency)\b",
    r"\b(crash(es|ed)?|freez(e|ing)|unresponsive)\b",
    r"\b(outage|incident|service\s+down)\b",
    r"\b(5\d{2}|4\d{2}|500|502|503|504|404|401|403)\b",
    r"\b(error\s*code\s*\d+|exception|stack\s*trace)\b",
)
TERM_WEIGHT = 1.0
PATTERN_WEIGHT = 3.0

# Penalty phrases per topic; each hit subtracts half the field's weight.
PENALTY_PHRASES = {
    "Billing and Payment": ("not a billing", "not billing", "no billing issue"),
    "Technical Issue": ("not a bug", "not an error", "working fine"),
    "Product Usage": ("don't need help", "figured it out"),
    "Account and Access": ("can access", "login working", "no access issues"),
    "General Feedback": (),
}

# Words that negate a literal term when they precede it with at most two words between.
NEGATION_WORDS = ("not", "no", "can't", "cannot", "unable", "isn't", "doesn't", "won't")

# How-to cues that keep a request for help counting as a Product Usage question.
HOW_TO_CUES = (
    "how to", "how do i", "tutorial", "guide", "best practice", "example", "configure",
    "setup", "set up",
)

# Multiplier on Technical Issue subject hits, and the factor applied to Product Usage
# when a ticket asks for generic help next to a technical fault.
TECHNICAL_SUBJECT_BOOST = 1.4
USAGE_HELP_DAMPING = 0.5
# Factor on a negated term's hits.
NEGATED_HIT_FACTOR = -0.5
# Subject weight for short (at most two words) and longer subjects.
SHORT_SUBJECT_WEIGHT, SUBJECT_WEIGHT = 0.3, 0.4
