"""Models trained on the catalog's text.

Training uses every course and every term. Feature hashing maps terms to a fixed number of buckets,
which bounds model size regardless of vocabulary growth.
"""
