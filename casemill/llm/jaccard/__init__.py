"""Exact Jaccard similarity join on word shingles, based on partitioning the shingle universe.

Implements Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins", 2015.
Two similar sets differ in at most ``d`` shingles. All shingles are hashed into segments, and each segment gets an
allowance of 0, 1 or 2 such that the allowances sum to ``d + 1``. By the pigeonhole principle, the two sets differ by
less than the allowance in some segment, where their subsets are either equal or equal after deleting one shingle.

- ``segments``: builds shingle sets, size bands, and signatures for subsets and their one-deletion neighbours.
- ``screen``: prunes texts whose subsets alone rule out any match, which removes most texts.
- ``index``: builds inverted lists for the remaining texts and finds each set's lowest-cost allowance allocation.
- ``verify``: compares the candidates' actual shingles, in tiles of bounded size.
- ``join``: links similar documents, groups them and deduplicates.
"""
