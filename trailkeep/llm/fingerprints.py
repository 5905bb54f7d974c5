"""Order MinHash fingerprints, which are sensitive to both content and word order.

See Marçais et al., "Locality-sensitive hashing for the edit distance", Bioinformatics 35(14), 2019.
The k-mers (word n-grams here) are numbered by occurrence so that duplicates count. For each
permutation, the smallest few k-mers are selected, restored to text order and hashed as a tuple.
Each permutation is split into bins that yield one tuple each (Li, Owen and Zhang, NeurIPS 2012),
so a single sort fills many slots. With one bin this reduces to the original algorithm.

A fingerprint is a native column expression: it runs in the JVM and needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.llm.expressions import let, split_words

# Each k-mer is packed into a long: its hash in the high half and its position in the low half.
_HALF_BITS = 32


def add_fingerprints(docs: DataFrame, **minhash_params: int) -> DataFrame:
    """Add a ``fingerprint`` of the full ``text``; see :func:`order_minhash` for the parameters.

    Identical texts get identical fingerprints, and no other column is read. If a text is null or
    has no words, all of its slots are null.
    """
    return docs.withColumn(
        "fingerprint", order_minhash(F.col("text"), **minhash_params)
    )


def order_minhash(
    text: Column,
    kmer_words: int = 2,
    tuple_size: int = 2,
    permutations: int = 3,
    bins: int = 16,
) -> Column:
    """Return an array of ``permutations * bins`` slots, each a tuple hash or null for an empty bin.

    Words are split on ASCII whitespace. A k-mer starts at every word, so trailing k-mers are
    shorter and even a single-word text has a fingerprint. ``bins`` must be a power of two.
    """
    if min(kmer_words, tuple_size, permutations, bins) < 1 or bins.bit_count() > 1:
        raise ValueError("all sizes must be at least 1, and bins a power of two")

    def build_kmers(words: Column) -> Column:
        def encode_kmer(word: Column, position: Column) -> Column:
            next_words = (
                F.get(words, position + offset) for offset in range(1, kmer_words)
            )
            return F.shiftleft(F.xxhash64(word, *next_words), _HALF_BITS).bitwiseOR(
                position
            )

        return F.sort_array(F.transform(words, encode_kmer))

    def build_slots(kmers: Column, permutation: int) -> Column:
        permuted = F.transform(kmers, lambda kmer: _rehash(kmer, F.lit(permutation)))
        # Reuse the original k-mer hashes as the first permutation.
        sorted_kmers = F.sort_array(permuted if permutation else kmers)
        return let(sorted_kmers, lambda arr: _tuple_hashes(arr, tuple_size, bins))

    kmers = let(
        let(split_words(F.coalesce(text, F.lit(""))), build_kmers), _rehash_duplicates
    )
    return let(
        kmers, lambda arr: F.concat(*(build_slots(arr, n) for n in range(permutations)))
    )


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of matching slots, ignoring slots that are null in both fingerprints.

    Two texts with no words have a similarity of 1.
    """

    def compare_slots(left: Column, right: Column) -> Column:
        return F.when(left.isNotNull() | right.isNotNull(), left.eqNullSafe(right))

    def match_ratio(matches: Column) -> Column:
        match_count = F.size(F.array_remove(matches, False))
        return F.when(F.size(matches) == 0, 1.0).otherwise(
            match_count / F.size(matches)
        )

    return let(
        F.array_compact(F.zip_with(fingerprint, other, compare_slots)), match_ratio
    )


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as eight hex digits per slot, using all zeros for null slots."""

    def format_slot(slot: Column) -> Column:
        return F.lpad(F.hex(_low_half(slot.cast("long"))), 8, "0")

    return F.lower(F.array_join(F.transform(fingerprint, format_slot), "", "0" * 8))


def _high_half(kmer: Column) -> Column:
    return F.shiftright(kmer, _HALF_BITS)


def _low_half(kmer: Column) -> Column:
    return kmer.bitwiseAND(2**_HALF_BITS - 1)


def _rehash(kmer: Column, salt: Column) -> Column:
    return kmer.bitwiseXOR(F.shiftleft(F.xxhash64(_high_half(kmer), salt), _HALF_BITS))


def _rehash_duplicates(ordered: Column) -> Column:
    """Rehash each duplicate in a sorted k-mer array, salting it with its occurrence index."""

    def rehash_if_duplicate(kmer: Column, index: Column) -> Column:
        is_duplicate = _high_half(kmer.bitwiseXOR(F.get(ordered, index - 1))) == 0
        occurrence = index - _count_below(ordered, _high_half(kmer))
        return F.when(is_duplicate, _rehash(kmer, -occurrence)).otherwise(kmer)

    return F.transform(ordered, rehash_if_duplicate)


def _tuple_hashes(sorted_kmers: Column, tuple_size: int, bins: int) -> Column:
    """Split the hash range into bins and hash each bin's smallest k-mers in text order."""
    bin_width = 2**_HALF_BITS // bins

    def hash_bin(bin_start: Column) -> Column:
        smallest = F.slice(
            sorted_kmers, _count_below(sorted_kmers, bin_start) + 1, tuple_size
        )
        in_bin = F.filter(
            smallest, lambda kmer: _high_half(kmer) < bin_start + bin_width
        )
        by_position = F.array_sort(
            in_bin, lambda a, b: (_low_half(a) - _low_half(b)).cast("int")
        )
        hashes = F.transform(by_position, _high_half)
        return let(hashes, lambda arr: F.when(F.size(arr) > 0, F.hash(arr)))

    bin_starts = range(-(2 ** (_HALF_BITS - 1)), 2 ** (_HALF_BITS - 1), bin_width)
    return F.transform(F.lit(list(bin_starts)).cast("array<long>"), hash_bin)


def _count_below(kmers: Column, bound: Column) -> Column:
    """Count the k-mers with a hash below ``bound`` by binary search. ``kmers`` must be sorted."""

    def advance(acc: Column, bit: Column) -> Column:
        probe = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(_high_half(F.get(kmers, probe - 1)) < bound, probe).otherwise(acc)

    return F.aggregate(
        F.sequence(F.length(F.bin(F.size(kmers))) - 1, F.lit(0)), F.lit(0), advance
    )
