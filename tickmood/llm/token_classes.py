"""Partition a vocabulary into frequency classes, so that a network only has to predict the class.

A token's probability is its class probability times its probability within the class (Goodman, "Classes for
fast maximum entropy training", 2001). Within-class probabilities and class priors are estimated from counts,
conditioned on the previous token.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from tickmood.llm.attention import NetworkConfig

SMOOTHING = 0.1
NUM_FREQUENT_TOKENS = 2048
# Pseudo-counts that smooth the bigram estimates toward the unigram within-class and class probabilities.
PRIOR_PAIRS, PRIOR_CLASSES = 3.0, 10.0


@dataclass(frozen=True)
class TokenClassModel:
    """A class-based model that counts bigrams by the first token's embedding row and the second token's *slot*.

    The most frequent tokens each have their own slot, and the remaining tokens of a class share one.
    """

    prior: (
        np.ndarray
    )  # per class; after fitting bigrams, one such vector per embedding row
    inputs: np.ndarray  # per token: its row in the network's embedding table
    classes: np.ndarray  # per token
    slots: np.ndarray  # per token
    log_shares: np.ndarray  # per token: log probability within its slot
    slot_classes: np.ndarray
    log_slot_shares: (
        np.ndarray
    )  # per slot: log probability within its class; after fitting bigrams, one vector per embedding row

    @classmethod
    def of(
        cls,
        counts: np.ndarray,
        config: NetworkConfig,
        counted_tokens: int = NUM_FREQUENT_TOKENS,
    ) -> TokenClassModel:
        """Build a model from the count of every token id, without bigram statistics.

        Classes are contiguous frequency-rank ranges of roughly equal probability mass, so the most frequent tokens
        form singleton classes. Frequent tokens get their own embedding row, and the rest share a quarter of the rows.
        """
        probabilities = (counts + SMOOTHING) / (counts + SMOOTHING).sum()
        order = np.argsort(-probabilities, kind="stable")
        ranks = np.argsort(order)
        cdf = np.cumsum(np.append(0, probabilities[order]))
        boundaries = [0]
        for remaining_classes in range(config.classes, 0, -1):
            end = np.searchsorted(
                cdf,
                cdf[boundaries[-1]]
                + (cdf[-1] - cdf[boundaries[-1]]) / remaining_classes,
            )
            boundaries.append(
                int(
                    np.clip(
                        end, boundaries[-1] + 1, len(counts) - remaining_classes + 1
                    )
                )
            )
        classes = np.searchsorted(boundaries[1:-1], ranks, "right").astype(np.int16)
        num_dedicated = config.inputs - max(1, config.inputs // 4)
        embedding_rows = np.where(
            ranks < num_dedicated,
            ranks,
            num_dedicated + ranks % (config.inputs - num_dedicated),
        ).astype(np.int32)

        slot_keys = np.where(
            ranks < counted_tokens, ranks, len(counts) + classes.astype(int)
        )
        _, first_tokens, slots = np.unique(
            slot_keys, return_index=True, return_inverse=True
        )
        prior = np.bincount(classes, probabilities)
        slot_prior = np.bincount(slots, probabilities)
        token_log_probs = np.log(probabilities / slot_prior[slots])
        slot_log_probs = np.log(slot_prior / prior[classes[first_tokens]])
        return cls(
            prior,
            embedding_rows,
            classes,
            slots.astype(np.int32),
            token_log_probs,
            classes[first_tokens],
            slot_log_probs,
        )

    def previous(self, ids: np.ndarray) -> np.ndarray:
        """Return the embedding row of each token's predecessor. Texts are concatenated, so an end token precedes each text."""
        return np.roll(self.inputs.take(ids), 1)

    def pairs(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's bigram as a flat index into ``log_slot_shares``."""
        return self.previous(ids) * len(self.slot_classes) + self.slots.take(ids)

    def having_seen(self, bigram_counts: np.ndarray) -> TokenClassModel:
        """Return a copy with class priors and slot probabilities estimated from the counts of all ``pairs``."""
        counts = bigram_counts.reshape(-1, len(self.slot_classes))
        class_one_hot = np.eye(len(self.prior))[self.slot_classes]
        smoothed_slot_counts = counts + PRIOR_PAIRS * np.exp(self.log_slot_shares)
        class_counts = counts @ class_one_hot
        slot_probs = (
            smoothed_slot_counts / (class_counts + PRIOR_PAIRS)[:, self.slot_classes]
        )
        prior = (class_counts + PRIOR_CLASSES * self.prior) / (
            class_counts.sum(axis=1, keepdims=True) + PRIOR_CLASSES
        )
        return replace(
            self, prior=prior, log_slot_shares=np.log(slot_probs).astype(np.float32)
        )

    def log_within(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's log probability within its class. Requires a model returned by ``having_seen``."""
        return self.log_slot_shares.take(self.pairs(ids)) + self.log_shares.take(ids)
