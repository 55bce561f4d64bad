"""Vector search: find the highest-scoring item vectors for each query vector.

``exact`` returns every match; ``approximate`` trades a measured loss of recall for less computation.
Both partition the work into ``tiles`` of bounded size. Within a tile, ``pruning`` discards items
that provably cannot match, and ``scoring`` scores the rest by matrix multiplication. Candidate
pairs exist only in the score matrix; only matches are materialized as rows.
"""
