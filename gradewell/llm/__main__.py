from gradewell.cli import build_parser, main, get_module_jobs
from gradewell.llm import jobs

main(
    parser=build_parser(
        get_module_jobs(jobs),
        "gradewell.llm",
        "Prepare a text corpus for training language models.",
    )
)
