"""Neighbours of texts, on token ids made up for the test."""

import numpy as np

from shelfstar.llm import packing
from shelfstar.llm.topics import TopicOrder


def test_neighbours_are_ranked_by_all_terms_of_the_seed():
    rng = np.random.default_rng(4)
    chance = 1 / np.arange(3, 2003)
    texts = [rng.choice(2000, 150, p=chance / chance.sum()).astype("<u4") for _ in range(120)]
    idf = rng.uniform(0.5, 5, 2000)
    index = packing.ShardIndex(texts, idf, 150.0)
    counts = np.stack([np.bincount(t, minlength=2000) for t in texts])
    weight = idf * counts * (packing.K1 + 1) / (counts + packing.K1)
    for seed in range(20):
        score = weight[:, counts[seed] > 0].sum(1)
        found = index.neighbours(seed)
        assert sorted(found) == np.flatnonzero(score > 0).tolist()
        assert np.allclose(score[found], np.sort(score[score > 0])[::-1])


def test_texts_of_one_topic_share_a_shard_at_any_number_of_shards():
    rng = np.random.default_rng(5)
    topic = rng.permutation(np.repeat(np.arange(40), 25))
    # A third of each text is from the 50 terms of its topic, the rest from 500 common ones.
    texts = [np.r_[rng.integers(0, 500, 80), 500 + 50 * t + rng.integers(0, 50, 40)].astype("<u4") for t in topic]
    frequency = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=2500)
    idf = np.log(1 + (len(texts) - frequency + 0.5) / (frequency + 0.5))
    index = packing.ShardIndex(texts, idf, 120.0)
    best = np.array([[k for k in index.neighbours(seed)[:11] if k != seed][:10] for seed in range(len(texts))])
    sample = [texts[k] for k in rng.choice(len(texts), 500, replace=False)]
    leaf, along = TopicOrder.fit(sample, idf, 120.0).places(texts)
    place = np.argsort(np.lexsort([along, leaf]))
    for shards in (4, 10, 20):
        shard = place * shards // len(texts)
        assert (shard[best] == shard[:, None]).mean() > 0.75
