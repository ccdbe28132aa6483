-- The model of each kind that is in service.
FROM model_versions QUALIFY model_version = max(model_version) OVER (PARTITION BY kind)
