"""A generalised suffix automaton over words that matches n-grams from many items in one pass."""

from collections.abc import Hashable, Iterable, Sequence

_ROOT_STATE = 0


class WindowAutomaton:
    """Recognises every word n-gram in the items, using at most two states per item word.

    Each item is an ``(id, words, window_size)`` tuple, where the window size is the number of
    consecutive words required for a match. Each state records which of its n-grams are windows.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[bytes], int]]):
        self._next: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for _, words, _ in items:
            state = _ROOT_STATE
            for word in words:
                state = self._extend(state, word)

        self._windows: dict[int, dict[int, set]] = {}
        for item_id, words, window_size in items:
            self._mark_windows(item_id, words, window_size)
        self._shortest_window = min(
            (window_size for _, _, window_size in items), default=1
        )
        self._marked_suffix = [_ROOT_STATE] * len(self._next)
        for state in sorted(range(1, len(self._next)), key=self._longest.__getitem__):
            inherited = self._marked_suffix[self._link[state]]
            self._marked_suffix[state] = state if state in self._windows else inherited

    def _new_state(
        self, max_length: int, suffix_link: int, transitions: dict[bytes, int]
    ) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        if word in self._next[last]:
            return self._exact_successor(last, word)
        new_state = self._new_state(self._longest[last] + 1, _ROOT_STATE, {})
        state = last
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is this state's plus ``word``; clone if needed."""
        target = self._next[state][word]
        max_length = self._longest[state] + 1
        if self._longest[target] == max_length:
            return target
        clone = self._new_state(
            max_length, self._link[target], dict(self._next[target])
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _mark_windows(
        self, item_id: Hashable, words: Sequence[bytes], window_size: int
    ) -> None:
        state = _ROOT_STATE
        for word_count, word in enumerate(words, 1):
            state = self._next[state][word]
            while self._longest[self._link[state]] >= window_size:
                state = self._link[state]
            if word_count >= window_size:
                self._windows.setdefault(state, {}).setdefault(window_size, set()).add(
                    item_id
                )

    def scan(self, words: Iterable[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Return the word range of the longest match ending at each word, and all matched ids."""
        transitions = self._next
        suffix_links = self._link
        max_lengths = self._longest
        vocabulary = transitions[_ROOT_STATE]
        min_window_size = self._shortest_window
        ranges, matched_windows = [], set()
        state, match_length = _ROOT_STATE, 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state, match_length = _ROOT_STATE, 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state][word]
            match_length = match_length + 1
            if match_length >= min_window_size and (
                windows := self._windows_ending(state, match_length)
            ):
                matched_windows.update(windows)
                ranges.append((end - max(windows)[0], end))
        return ranges, set().union(
            *(
                self._windows[window_state][size]
                for size, window_state in matched_windows
            )
        )

    def _windows_ending(self, state: int, match_length: int) -> list[tuple[int, int]]:
        """Return the size and state of each window that is a suffix of the current match."""
        windows = []
        while state := self._marked_suffix[state]:
            windows += [
                (size, state) for size in self._windows[state] if size <= match_length
            ]
            state = self._link[state]
        return windows
