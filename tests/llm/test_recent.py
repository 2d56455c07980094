"""The store of results by word."""

from fleetgrowth.llm.recent import LONGEST_KEPT, Recent


class Lengths(Recent):
    def __init__(self, limit):
        super().__init__(limit)
        self.asked = []

    def work_out(self, word):
        self.asked.append(word)
        return len(word)


def test_words_that_keep_coming_are_worked_out_once():
    lengths = Lengths(2)
    for other in ("a", "bb", "ccc", "dddd", "eeeee"):
        assert lengths["often"] == 5 and lengths[other] == len(other)
    assert lengths.asked.count("often") == 1
    assert len(lengths) + len(lengths.older) <= 4


def test_very_long_words_are_not_kept():
    lengths = Lengths(2)
    long = "x" * (LONGEST_KEPT + 1)
    assert lengths[long] == lengths[long] == LONGEST_KEPT + 1
    assert lengths.asked == [long, long] and not lengths
