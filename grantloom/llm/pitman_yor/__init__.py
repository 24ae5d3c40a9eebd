"""Training and scoring for a hierarchical Pitman-Yor bigram language model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that follow
it and whose dishes are words. Each table sends a customer to a shared parent restaurant, whose own tables draw from
a uniform base distribution.

`seating` implements the Gibbs sampling step, `training` runs it on Spark, and `model` scores texts. `blocks`
tokenizes texts into arrays, and `exchange` shuffles those arrays between the text, bigram and word partitions.
"""
