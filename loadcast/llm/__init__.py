"""Text-corpus operators for preparing language-model training data.

Each module holds one operator as DataFrame -> DataFrame functions; ``queries``
applies them to the tables of a data folder with production parameters.
"""
