"""Spark ML pipeline stages for the models, which can be saved and applied without refitting.

Estimators are not given test rows. Predictors are fitted on the rows whose ``split`` is "train";
vocabularies and scalers are fitted on all input rows.
"""
