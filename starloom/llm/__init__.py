"""Preparation of language-model training text: one module for each operation.

quality        adaptive quality thresholds per language and source
toxicity       classifier chain over document labels
bpe            byte-level BPE encoding and decoding
privacy        removal of personal data and of the terms that reveal it
licences       licence notices found by matching statistics
preferences    chosen and rejected conversations as masked completions
sharding       reproducible global shuffle into equal shards
decontaminate  benchmark questions found in documents, also re-parameterised
token_store    compressed bit-plane storage of token ids
near_duplicates  groups of near-identical documents
"""
