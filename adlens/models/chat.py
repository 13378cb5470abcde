"""HTTP client for a chat model served with an Ollama-style ``/api/chat`` endpoint.

Each prompt is sent as one user message in JSON mode at temperature 0, so the
same text gets the same answer. Calls have a timeout and a bounded number of
retries with backoff. A call that still gets no answer raises ``NoAnswer`` and
ends the run: silence is not a reply, and must never count as one. The endpoint
and model come from the caller, never from code.

The client is pickled to the executors; each task opens its own connections,
and the number of tasks bounds how many calls run at once.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable


class NoAnswer(RuntimeError):
    """The model server gave no usable answer to a call, retries included."""


Transport = Callable[[str, bytes, float], bytes]


def _http_post(url: str, body: bytes, timeout: float) -> bytes:
    request = urllib.request.Request(url, data=body, headers={"Content-Type": "application/json"})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


class ChatModel:
    """Callable from a list of prompts to a list of raw reply texts."""

    def __init__(
        self,
        endpoint: str,
        model: str,
        timeout: float = 120.0,
        retries: int = 3,
        backoff: float = 1.0,
        transport: Transport | None = None,
    ):
        self.endpoint = endpoint.rstrip("/")
        self.name = model
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff
        self.transport = transport

    def request_body(self, prompt: str) -> bytes:
        return json.dumps(
            {
                "model": self.name,
                "messages": [{"role": "user", "content": prompt}],
                "format": "json",
                "stream": False,
                "options": {"temperature": 0},
            }
        ).encode("utf-8")

    def _call(self, prompt: str) -> str:
        send = self.transport or _http_post
        body = self.request_body(prompt)
        for attempt in range(self.retries + 1):
            try:
                raw = send(f"{self.endpoint}/api/chat", body, self.timeout)
                return json.loads(raw)["message"]["content"]
            except (OSError, ValueError, KeyError, TypeError) as error:
                failure = error
                if attempt < self.retries:
                    time.sleep(self.backoff * 2**attempt)
        raise NoAnswer(f"no answer from {self.endpoint} after {self.retries + 1} calls") from failure

    def __call__(self, prompts: list[str]) -> list[str]:
        return [self._call(p) for p in prompts]
