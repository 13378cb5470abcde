"""A deterministic keyword labeller that stands in for a chat model.

It answers like a chat model in JSON mode (one JSON object per prompt) and
reads only the review text inside the prompt, never the instruction, which
names every label. It is meant for tests and dry runs of the labelling jobs:
matching it proves the plumbing, not labelling quality.
"""

from __future__ import annotations

import json

from adlens.functions.labels import text_of_prompt

# Cue words per topic, checked in this order; a text with none is "other".
TOPIC_CUES = {
    "shipping": ("courier", "delivery", "delivered", "arrived", "shipping", "parcel", "package", "van", "post"),
    "support": ("refund", "support", "helpdesk", "email", "customer service", "answer", "replied"),
    "price": ("price", "cheap", "expensive", "cost", "deal", "money", "$", "value"),
    "quality": ("skin", "scent", "smell", "texture", "quality", "jar", "bottle", "rash", "broke", "leak"),
}

# Cue words that make a review negative; any other review is positive.
NEGATIVE_CUES = (
    "awful", "terrible", "bad", "worst", "waiting", "nobody", "never", "broke", "broken", "rash",
    "disappoint", "refund", "leak", "too expensive", "overpriced", "late", "missing", "sadly",
)


def _has_cue(text: str, cue: str) -> bool:
    """Whether ``cue`` stands in ``text``, at the start of a word if it begins like one."""
    at = text.find(cue)
    while at > 0 and cue[0].isalnum() and (text[at - 1].isalnum() or text[at - 1] == "_"):
        at = text.find(cue, at + 1)
    return at >= 0


def label_text(text: str) -> tuple[str, str]:
    """(sentiment, topic) for one review text, from its whole content."""
    lowered = text.lower()
    sentiment = "negative" if any(_has_cue(lowered, c) for c in NEGATIVE_CUES) else "positive"
    topic = next((t for t, cues in TOPIC_CUES.items() if any(_has_cue(lowered, c) for c in cues)), "other")
    return sentiment, topic


class KeywordModel:
    """Callable from a list of prompts to a list of JSON replies."""

    name = "keyword-stub"

    def __call__(self, prompts: list[str]) -> list[str]:
        replies = []
        for prompt in prompts:
            sentiment, topic = label_text(text_of_prompt(prompt))
            replies.append(json.dumps({"sentiment": sentiment, "topic": topic}))
        return replies
