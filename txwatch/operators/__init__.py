"""DataFrame operators: cleaning, features, the isolation forest, ranking,
alerts, evaluation, dashboard reports and data-quality audits."""
