FROM ${transform_captures}
