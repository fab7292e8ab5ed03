"""K-way merge of sorted runs using a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from collections.abc import Iterator, Sequence


def merge(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Yield the lines of sorted runs in order, using one comparison per line per tree level.

    Run i is leaf `len(runs) + i`. Each internal node stores the run that lost the comparison there,
    so the winning run's next line is only compared with the losers on its path to the root.
    """
    num_runs = len(runs)
    if not num_runs:
        return
    heads = [next(run, None) for run in runs]

    def sorts_before(run_a: int, run_b: int) -> bool:
        head_a, head_b = heads[run_a], heads[run_b]
        return head_a is not None and (head_b is None or head_a < head_b)

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = num_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
